-- Z-scores with statistics from the train period (before 2021-02-01) only.
WITH t AS (SELECT *, CASE WHEN date < DATE '2021-02-01' THEN 'train' ELSE 'test' END AS split FROM (SELECT id, date, CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) + 1 AS INTEGER) AS dayofweek, CAST(dayofyear(date) AS INTEGER) AS dayofyear, CAST(weekofyear(date) AS INTEGER) AS week, sales FROM shop_records WHERE event_timestamp IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL)),
     s AS (SELECT avg(day) AS day_m, stddev_pop(day) AS day_s, avg(dayofweek) AS dayofweek_m, stddev_pop(dayofweek) AS dayofweek_s,
                  avg(dayofyear) AS dayofyear_m, stddev_pop(dayofyear) AS dayofyear_s, avg(week) AS week_m, stddev_pop(week) AS week_s,
                  avg(sales) AS sales_m, stddev_pop(sales) AS sales_s
           FROM t WHERE split = 'train')
SELECT t.id, t.split, CASE WHEN s.day_s = 0 THEN 0.0 ELSE (t.day - s.day_m) / s.day_s END AS day_z, CASE WHEN s.dayofweek_s = 0 THEN 0.0 ELSE (t.dayofweek - s.dayofweek_m) / s.dayofweek_s END AS dayofweek_z, CASE WHEN s.dayofyear_s = 0 THEN 0.0 ELSE (t.dayofyear - s.dayofyear_m) / s.dayofyear_s END AS dayofyear_z, CASE WHEN s.week_s = 0 THEN 0.0 ELSE (t.week - s.week_m) / s.week_s END AS week_z, CASE WHEN s.sales_s = 0 THEN 0.0 ELSE (t.sales - s.sales_m) / s.sales_s END AS sales_z, t.sales FROM t, s
