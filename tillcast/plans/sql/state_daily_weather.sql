-- One row per state and day with the means over its (possibly repeated) rows.
SELECT state, date, count(*) AS n_rows,
       avg(maxtemperaturec) AS maxtemperaturec,
       avg(CAST(precipitationmm AS DOUBLE)) AS precipitationmm
FROM state_weather WHERE state IS NOT NULL AND date IS NOT NULL
GROUP BY state, date
