-- Covariance over variance of sales on the day number, from each frame row's own trailing means.
WITH r AS (SELECT id, store, sales, datediff('day', DATE '1970-01-01', date) AS dn
           FROM shop_records WHERE date IS NOT NULL),
q AS (SELECT *,
        avg(dn) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS md90,
        avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS my90,
        avg(dn) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS md365,
        avg(sales) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS my365
      FROM r),
t AS (SELECT id,
        avg((dn - md90) * (sales - my90)) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS a90,
        avg((dn - md90) * (dn - md90)) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS b90,
        avg((dn - md365) * (sales - my365)) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS a365,
        avg((dn - md365) * (dn - md365)) OVER (PARTITION BY store ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS b365
      FROM q)
SELECT id, a90 / nullif(b90, 0) AS linmod_quarterly, a365 / nullif(b365, 0) AS linmod_yearly FROM t
UNION ALL
SELECT id, NULL, NULL FROM shop_records WHERE date IS NULL
