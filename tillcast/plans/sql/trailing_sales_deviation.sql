-- Trailing sample standard deviation of sales over the previous n calendar days.
WITH r AS (SELECT id, store, sales, datediff('day', DATE '1970-01-01', date) AS dn
           FROM shop_records WHERE date IS NOT NULL)
SELECT id,
  stddev_samp(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_std_sales_30,
  stddev_samp(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS rolling_std_sales_90,
  stddev_samp(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 180 PRECEDING AND 1 PRECEDING) AS rolling_std_sales_180,
  stddev_samp(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS rolling_std_sales_365,
  stddev_samp(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 730 PRECEDING AND 1 PRECEDING) AS rolling_std_sales_730
FROM r
UNION ALL
SELECT id, NULL, NULL, NULL, NULL, NULL FROM shop_records WHERE date IS NULL
