-- Snapshot values for each request's store, request values passed through.
WITH c AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY store ORDER BY event_timestamp DESC, created DESC, prevquarter_sales DESC NULLS LAST, shopavg_open DESC NULLS LAST, promo DESC NULLS LAST, daysincompetition DESC NULLS LAST, weather_maxtemp DESC NULLS LAST) AS rn FROM feature_log),
     s AS (SELECT * FROM c WHERE rn = 1)
SELECT r.request_id, r.store, r.val_to_add, r.val_to_add_2,
       s.prevquarter_sales, s.shopavg_open, s.promo, s.daysincompetition, s.weather_maxtemp
FROM feature_requests r LEFT JOIN s ON s.store = r.store
