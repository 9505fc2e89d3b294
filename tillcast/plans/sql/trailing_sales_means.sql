-- Trailing means of sales and customers over the previous n calendar days, today excluded.
WITH r AS (SELECT id, store, sales, customers, datediff('day', DATE '1970-01-01', date) AS dn
           FROM shop_records WHERE date IS NOT NULL)
SELECT id,
  avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_avg_sales_30,
  avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS rolling_avg_sales_90,
  avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 180 PRECEDING AND 1 PRECEDING) AS rolling_avg_sales_180,
  avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS rolling_avg_sales_365,
  avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 730 PRECEDING AND 1 PRECEDING) AS rolling_avg_sales_730,
  avg(customers) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_avg_customers_30,
  avg(customers) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS rolling_avg_customers_90,
  avg(customers) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 180 PRECEDING AND 1 PRECEDING) AS rolling_avg_customers_180,
  avg(customers) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS rolling_avg_customers_365,
  avg(customers) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 730 PRECEDING AND 1 PRECEDING) AS rolling_avg_customers_730
FROM r
UNION ALL
SELECT id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM shop_records WHERE date IS NULL
