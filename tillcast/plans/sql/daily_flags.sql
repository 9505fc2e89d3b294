-- 0/1 flags per fact row; only the code 't' counts as a state holiday.
SELECT id,
       CASE WHEN open THEN 1 ELSE 0 END AS open_flag,
       CASE WHEN promo THEN 1 ELSE 0 END AS promo_flag,
       CASE WHEN schoolholiday THEN 1 ELSE 0 END AS schoolholiday_flag,
       CASE WHEN stateholiday = 't' THEN 1 ELSE 0 END AS stateholiday_flag,
       CASE WHEN schoolholiday OR stateholiday = 't' THEN 1 ELSE 0 END AS holiday_flag,
       1 - CASE WHEN open THEN 1 ELSE 0 END AS closurefeat
FROM shop_records
