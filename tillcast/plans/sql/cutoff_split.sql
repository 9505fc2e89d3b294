-- Train before 2021-02-01, test from it on.
WITH t AS (SELECT id, date, CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) + 1 AS INTEGER) AS dayofweek, CAST(dayofyear(date) AS INTEGER) AS dayofyear, CAST(weekofyear(date) AS INTEGER) AS week, sales FROM shop_records WHERE event_timestamp IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL)
SELECT id, date, CASE WHEN date < DATE '2021-02-01' THEN 'train' ELSE 'test' END AS split FROM t
