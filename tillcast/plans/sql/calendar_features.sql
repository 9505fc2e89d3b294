-- Calendar parts of each fact's date; weekday Sunday 1 .. Saturday 7, ISO week, calendar year.
WITH r AS (SELECT id, date, CAST(datediff('day', DATE '1970-01-01', date) AS INTEGER) AS dn FROM shop_records)
SELECT id,
       CAST(day(date) AS INTEGER) AS day,
       CAST(dayofweek(date) + 1 AS INTEGER) AS dayofweek,
       CAST(dayofyear(date) AS INTEGER) AS dayofyear,
       CAST(month(date) AS INTEGER) AS month,
       CAST(weekofyear(date) AS INTEGER) AS week,
       CAST(year(date) AS INTEGER) AS year,
       dn AS date_num,
       CAST(((dn % 14) + 14) % 14 AS INTEGER) AS daysinpromocycle,
       CAST(((dn % 90) + 90) % 90 AS INTEGER) AS secondary_promo_cycle_day
FROM r
