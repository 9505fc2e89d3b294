-- Features of each fact from the store's earlier facts that were loaded before its day began.
SELECT f.id, CASE WHEN f.date IS NOT NULL THEN count(k.id) END AS known_rows,
       avg(CASE WHEN k.date >= f.date - 90 THEN k.sales END) AS avg_sales_90_known,
       avg(CASE WHEN k.date >= f.date - 365 THEN k.sales END) AS avg_sales_365_known,
       avg(CASE WHEN k.promo THEN k.sales END) AS shopsales_promo_known,
       avg(CASE WHEN k.id IS NOT NULL THEN CASE WHEN k.open THEN 1.0 ELSE 0.0 END END) AS shopavg_open_known,
       CAST(f.date - max(k.date) AS INTEGER) AS days_since_known
FROM shop_records f LEFT JOIN shop_records k ON k.store = f.store AND k.date < f.date AND k.event_timestamp < CAST(f.date AS TIMESTAMP)
GROUP BY f.id, f.date
