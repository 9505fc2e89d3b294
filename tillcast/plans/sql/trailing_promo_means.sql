-- Trailing means over promotion days only: sales over 90 days, customers over 90 and 365.
WITH r AS (SELECT id, store, CASE WHEN promo THEN sales END AS ps, CASE WHEN promo THEN customers END AS pc,
                  datediff('day', DATE '1970-01-01', date) AS dn
           FROM shop_records WHERE date IS NOT NULL)
SELECT id,
  avg(ps) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS prevquarter_dps_med,
  avg(pc) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS prevquarter_cust_dps_med,
  avg(pc) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS prevyear_cust_dps_med
FROM r
UNION ALL
SELECT id, NULL, NULL, NULL FROM shop_records WHERE date IS NULL
