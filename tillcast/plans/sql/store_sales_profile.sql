-- Per store: mean sales overall, on promotion days and Saturdays, ratios and open share.
WITH s AS (
  SELECT store,
         avg(sales) AS avg_sales_overall,
         avg(CASE WHEN promo THEN sales END) AS avg_sales_promo,
         avg(CASE WHEN dayofweek(date) = 6 THEN sales END) AS avg_sales_saturday,
         CAST(count(*) FILTER (WHERE open) AS DOUBLE) / count(*) AS prop_open
  FROM shop_records GROUP BY store)
SELECT store, avg_sales_overall, avg_sales_promo, avg_sales_saturday,
       avg_sales_promo / nullif(avg_sales_overall, 0) AS promo_sales_ratio,
       avg_sales_saturday / nullif(avg_sales_overall, 0) AS saturday_sales_ratio,
       prop_open
FROM s
