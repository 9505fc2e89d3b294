-- Store means over the store's earlier days only.
WITH r AS (SELECT id, store, CASE WHEN open THEN 1 ELSE 0 END AS o,
                  CAST(sales AS DOUBLE) / nullif(customers, 0) AS spc, CASE WHEN promo THEN sales END AS ps,
                  datediff('day', DATE '1970-01-01', date) AS dn
           FROM shop_records WHERE date IS NOT NULL)
SELECT id,
  avg(o) OVER w AS shopavg_open_past,
  avg(spc) OVER w AS shopavg_salespercustomer_past,
  avg(ps) OVER w AS shopsales_promo_past
FROM r WINDOW w AS (PARTITION BY store ORDER BY dn RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
UNION ALL
SELECT id, NULL, NULL, NULL FROM shop_records WHERE date IS NULL
