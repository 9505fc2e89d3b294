-- Two views looked up as of each request: logged store features of up to 7000 days, daily facts of up to 7.
WITH a AS (SELECT store AS k, event_timestamp AS ts, prevquarter_sales, promo
           FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY store, event_timestamp ORDER BY created DESC,
                        prevquarter_sales DESC NULLS LAST, promo DESC NULLS LAST) AS rn FROM feature_log) WHERE rn = 1),
     b AS (SELECT store AS k, event_timestamp AS ts, sales, customers, promo
           FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY store, event_timestamp ORDER BY date DESC NULLS LAST, id DESC) AS rn
                 FROM shop_records WHERE event_timestamp IS NOT NULL) WHERE rn = 1),
     x AS (SELECT r.*, CASE WHEN a.ts >= r.event_timestamp - INTERVAL 7000 DAY THEN a.prevquarter_sales END AS stats_sales,
                  CASE WHEN a.ts >= r.event_timestamp - INTERVAL 7000 DAY THEN a.promo END AS stats_promo
           FROM feature_requests r ASOF LEFT JOIN a ON r.store = a.k AND r.event_timestamp >= a.ts)
SELECT x.request_id, x.store, x.event_timestamp, x.val_to_add, x.val_to_add_2,
       stats_sales AS store_stats__prevquarter_sales, stats_promo AS store_stats__promo,
       CASE WHEN b.ts >= x.event_timestamp - INTERVAL 7 DAY THEN b.sales END AS daily_facts__sales,
       CASE WHEN b.ts >= x.event_timestamp - INTERVAL 7 DAY THEN b.customers END AS daily_facts__customers,
       CASE WHEN b.ts >= x.event_timestamp - INTERVAL 7 DAY THEN b.promo END AS daily_facts__promo
FROM x ASOF LEFT JOIN b ON x.store = b.k AND x.event_timestamp >= b.ts
