-- Every fact row finds itself by id as of its own load time; incomplete rows are dropped.
WITH t AS (SELECT id, date, CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) + 1 AS INTEGER) AS dayofweek, CAST(dayofyear(date) AS INTEGER) AS dayofyear, CAST(weekofyear(date) AS INTEGER) AS week, sales FROM shop_records WHERE event_timestamp IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL)
SELECT day, dayofweek, dayofyear, week, sales FROM t
