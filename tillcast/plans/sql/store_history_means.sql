-- Whole-history store means over all rows.
SELECT store,
       avg(CASE WHEN open THEN 1 ELSE 0 END) AS shopavg_open,
       avg(CAST(sales AS DOUBLE) / nullif(customers, 0)) AS shopavg_salespercustomer,
       avg(CASE WHEN schoolholiday THEN 1 ELSE 0 END) AS shopavg_schoolholiday,
       avg(CASE WHEN schoolholiday OR stateholiday = 't' THEN sales END) AS shopsales_holiday,
       avg(CASE WHEN promo THEN sales END) AS shopsales_promo,
       avg(CASE WHEN dayofweek(date) = 6 THEN sales END) AS shopsales_saturday
FROM shop_records GROUP BY store
