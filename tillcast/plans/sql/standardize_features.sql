-- Z-scores with the population deviation over all training rows.
WITH t AS (SELECT id, date, CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) + 1 AS INTEGER) AS dayofweek, CAST(dayofyear(date) AS INTEGER) AS dayofyear, CAST(weekofyear(date) AS INTEGER) AS week, sales FROM shop_records WHERE event_timestamp IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL)
SELECT id, CASE WHEN stddev_pop(day) OVER () = 0 THEN 0.0 ELSE (day - avg(day) OVER ()) / stddev_pop(day) OVER () END AS day_z, CASE WHEN stddev_pop(dayofweek) OVER () = 0 THEN 0.0 ELSE (dayofweek - avg(dayofweek) OVER ()) / stddev_pop(dayofweek) OVER () END AS dayofweek_z, CASE WHEN stddev_pop(dayofyear) OVER () = 0 THEN 0.0 ELSE (dayofyear - avg(dayofyear) OVER ()) / stddev_pop(dayofyear) OVER () END AS dayofyear_z, CASE WHEN stddev_pop(week) OVER () = 0 THEN 0.0 ELSE (week - avg(week) OVER ()) / stddev_pop(week) OVER () END AS week_z, CASE WHEN stddev_pop(sales) OVER () = 0 THEN 0.0 ELSE (sales - avg(sales) OVER ()) / stddev_pop(sales) OVER () END AS sales_z, sales FROM t
