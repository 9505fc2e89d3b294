-- Newest logged row of the store at or before each request, at most 7000 days old.
WITH c AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY store, event_timestamp ORDER BY created DESC,
                  prevquarter_sales DESC NULLS LAST, shopavg_open DESC NULLS LAST, promo DESC NULLS LAST,
                  daysincompetition DESC NULLS LAST, weather_maxtemp DESC NULLS LAST) AS rn
           FROM feature_log),
     f AS (SELECT store, event_timestamp AS fts, prevquarter_sales, shopavg_open, promo, daysincompetition, weather_maxtemp
           FROM c WHERE rn = 1),
     j AS (SELECT r.request_id, r.store, r.event_timestamp, r.val_to_add, r.val_to_add_2, f.*
           FROM feature_requests r ASOF LEFT JOIN f ON r.store = f.store AND r.event_timestamp >= f.fts)
SELECT request_id, store, event_timestamp, val_to_add, val_to_add_2,
       CASE WHEN ok THEN prevquarter_sales END AS prevquarter_sales,
       CASE WHEN ok THEN shopavg_open END AS shopavg_open,
       CASE WHEN ok THEN promo END AS promo,
       CASE WHEN ok THEN daysincompetition END AS daysincompetition,
       CASE WHEN ok THEN weather_maxtemp END AS weather_maxtemp
FROM (SELECT *, fts >= event_timestamp - INTERVAL 7000 DAY AS ok FROM j)
