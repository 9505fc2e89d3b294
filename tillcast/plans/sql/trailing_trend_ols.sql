-- Least-squares slope of sales on the day number over the previous 90 and 365 days.
WITH r AS (SELECT id, store, sales, datediff('day', DATE '1970-01-01', date) AS dn,
                  CASE WHEN sales IS NOT NULL THEN datediff('day', DATE '1970-01-01', date) END AS vd
           FROM shop_records WHERE date IS NOT NULL)
SELECT id,
  CASE WHEN min(vd) OVER w90 < max(vd) OVER w90 THEN regr_slope(sales, dn) OVER w90 END AS ols_slope_90,
  CASE WHEN min(vd) OVER w365 < max(vd) OVER w365 THEN regr_slope(sales, dn) OVER w365 END AS ols_slope_365
FROM r
WINDOW w90 AS (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING),
       w365 AS (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING)
UNION ALL
SELECT id, NULL, NULL FROM shop_records WHERE date IS NULL
