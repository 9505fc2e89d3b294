-- Newest unexpired feature row per store as of 2021-06-30 00:00:00 (7000-day time to live).
WITH c AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY store ORDER BY event_timestamp DESC, created DESC, prevquarter_sales DESC NULLS LAST, shopavg_open DESC NULLS LAST, promo DESC NULLS LAST, daysincompetition DESC NULLS LAST, weather_maxtemp DESC NULLS LAST) AS rn FROM feature_log
           WHERE event_timestamp <= TIMESTAMP '2021-06-30 00:00:00'
             AND event_timestamp >= TIMESTAMP '2021-06-30 00:00:00' - INTERVAL 7000 DAY)
SELECT store, event_timestamp, created, prevquarter_sales, shopavg_open, promo, daysincompetition, weather_maxtemp FROM c WHERE rn = 1
