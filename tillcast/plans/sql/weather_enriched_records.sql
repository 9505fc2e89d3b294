-- The state's daily max temperature and rain for each fact, through the store's profile state.
WITH s AS (SELECT DISTINCT store, storestate FROM shop_profiles WHERE store IS NOT NULL),
     w AS (SELECT state, date, avg(maxtemperaturec) AS mt, avg(CAST(precipitationmm AS DOUBLE)) AS pr
           FROM state_weather GROUP BY state, date)
SELECT r.id, r.store, r.date, s.storestate, w.mt AS weather_maxtemp, w.pr AS weather_precip
FROM shop_records r LEFT JOIN s ON r.store = s.store
LEFT JOIN w ON w.state = s.storestate AND w.date = r.date
