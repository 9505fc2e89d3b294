-- The online snapshot after streaming every feature row: newest row per store.
WITH c AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY store ORDER BY event_timestamp DESC, created DESC, prevquarter_sales DESC NULLS LAST, shopavg_open DESC NULLS LAST, promo DESC NULLS LAST, daysincompetition DESC NULLS LAST, weather_maxtemp DESC NULLS LAST) AS rn FROM feature_log)
SELECT store, event_timestamp, created, prevquarter_sales, shopavg_open, promo, daysincompetition, weather_maxtemp FROM c WHERE rn = 1
