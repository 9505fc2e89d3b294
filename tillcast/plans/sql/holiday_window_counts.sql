-- Holiday rows of the store in the week before, the week from today and the week after.
WITH r AS (SELECT id, store, CASE WHEN schoolholiday OR stateholiday = 't' THEN 1 ELSE 0 END AS h,
                  datediff('day', DATE '1970-01-01', date) AS dn
           FROM shop_records WHERE date IS NOT NULL)
SELECT id,
  CAST(sum(h) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS BIGINT) AS holidays_lastweek,
  CAST(sum(h) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN CURRENT ROW AND 6 FOLLOWING) AS BIGINT) AS holidays_thisweek,
  CAST(sum(h) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS BIGINT) AS holidays_nextweek
FROM r
UNION ALL
SELECT id, NULL, NULL, NULL FROM shop_records WHERE date IS NULL
