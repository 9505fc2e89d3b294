-- Today's state weather over its trailing 7-day mean, each fact row of the state weighing once.
WITH s AS (SELECT DISTINCT store, storestate FROM shop_profiles WHERE store IS NOT NULL),
     w AS (SELECT state, date, avg(maxtemperaturec) AS mt, avg(CAST(precipitationmm AS DOUBLE)) AS pr
           FROM state_weather GROUP BY state, date),
     we AS (SELECT r.id, r.date, s.storestate, w.mt, w.pr
            FROM shop_records r LEFT JOIN s ON r.store = s.store
            LEFT JOIN w ON w.state = s.storestate AND w.date = r.date),
     d AS (SELECT storestate, date, datediff('day', DATE '1970-01-01', date) AS dn,
                  sum(mt) AS sm, count(mt) AS cm, sum(pr) AS sp, count(pr) AS cp
           FROM we WHERE storestate IS NOT NULL AND date IS NOT NULL GROUP BY storestate, date),
     t AS (SELECT storestate, date,
                  sum(sm) OVER w7 / nullif(sum(cm) OVER w7, 0) AS mean_mt,
                  sum(sp) OVER w7 / nullif(sum(cp) OVER w7, 0) AS mean_pr
           FROM d WINDOW w7 AS (PARTITION BY storestate ORDER BY dn RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT we.id, we.storestate,
       we.mt / nullif(t.mean_mt, 0) AS relativeweather_maxtemp,
       we.pr / nullif(t.mean_pr, 0) AS relativeweather_precip
FROM we LEFT JOIN t ON t.storestate = we.storestate AND t.date = we.date
