-- Each state's daily weather over the mean of its previous seven days, every day weighing once.
WITH d AS (SELECT state, date, datediff('day', DATE '1970-01-01', date) AS dn,
                  avg(maxtemperaturec) AS mt, avg(CAST(precipitationmm AS DOUBLE)) AS pr
           FROM state_weather WHERE state IS NOT NULL AND date IS NOT NULL GROUP BY state, date)
SELECT state, date,
       mt / nullif(avg(mt) OVER w7, 0) AS relativeweather_maxtemp,
       pr / nullif(avg(pr) OVER w7, 0) AS relativeweather_precip
FROM d WINDOW w7 AS (PARTITION BY state ORDER BY dn RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
