-- Open flag of the store's previous row in (date, id) order.
SELECT id, CAST(lag(CASE WHEN open THEN 1 ELSE 0 END) OVER (PARTITION BY store ORDER BY date, id) AS INTEGER) AS dayavg_openyesterday
FROM shop_records WHERE date IS NOT NULL
UNION ALL
SELECT id, NULL FROM shop_records WHERE date IS NULL
