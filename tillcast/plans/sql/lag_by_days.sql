-- Values of the store's rows exactly 1, 30 and 365 calendar days earlier.
WITH r AS (SELECT id, store, sales, CASE WHEN open THEN 1 ELSE 0 END AS o,
                  datediff('day', DATE '1970-01-01', date) AS dn
           FROM shop_records WHERE date IS NOT NULL),
l AS (SELECT id,
        avg(o) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS openyesterday_days,
        avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 30 PRECEDING AND 30 PRECEDING) AS sales_30d_ago,
        avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 365 PRECEDING) AS sales_365d_ago
      FROM r)
SELECT id, openyesterday_days, sales_30d_ago, sales_365d_ago,
       (sales_30d_ago - sales_365d_ago) / nullif(sales_365d_ago, 0) AS lastmonth_yoy_days
FROM l
UNION ALL
SELECT id, NULL, NULL, NULL, NULL FROM shop_records WHERE date IS NULL
