-- The weather table loaded from every valid Weather-topic message, repeats included.
WITH m AS (SELECT decode(value) AS v FROM topic_messages WHERE topic = 'Weather'),
     d AS (SELECT coalesce(json_valid(v), false) AND CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.date') END AS date,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.maxTemperatureC') END AS maxtemperaturec,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.meanTemperatureC') END AS meantemperaturec,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.minTemperatureC') END AS mintemperaturec,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.dewPointC') END AS dewpointc,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.meanDewPointC') END AS meandewpointc,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.minDewpointC') END AS mindewpointc,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.maxHumidity') END AS maxhumidity,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.meanHumidity') END AS meanhumidity,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.minHumidity') END AS minhumidity,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.maxSeaLevelPressurehPa') END AS maxsealevelpressurehpa,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.meanSeaLevelPressurehPa') END AS meansealevelpressurehpa,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.minSeaLevelPressurehPa') END AS minsealevelpressurehpa,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.maxVisibilityKm') END AS maxvisibilitykm,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.meanVisibilityKm') END AS meanvisibilitykm,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.minVisibilityKm') END AS minvisibilitykm,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.maxWindSpeedKmH') END AS maxwindspeedkmh,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.meanWindSpeedKmH') END AS meanwindspeedkmh,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.maxGustSpeedKmH') END AS maxgustspeedkmh,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.precipitationMm') END AS precipitationmm,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.cloudCover') END AS cloudcover,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.events') END AS events,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.windDirDegrees') END AS winddirdegrees,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.state') END AS state
           FROM m),
     g AS (SELECT * FROM d WHERE ok AND (nullif(date, '') IS NULL OR (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL)) AND (nullif(maxtemperaturec, '') IS NULL OR (regexp_full_match(trim(nullif(maxtemperaturec, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(maxtemperaturec, '')) AS INTEGER) IS NOT NULL)) AND (nullif(meantemperaturec, '') IS NULL OR (regexp_full_match(trim(nullif(meantemperaturec, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(meantemperaturec, '')) AS INTEGER) IS NOT NULL)) AND (nullif(mintemperaturec, '') IS NULL OR (regexp_full_match(trim(nullif(mintemperaturec, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(mintemperaturec, '')) AS INTEGER) IS NOT NULL)) AND (nullif(dewpointc, '') IS NULL OR (regexp_full_match(trim(nullif(dewpointc, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(dewpointc, '')) AS INTEGER) IS NOT NULL)) AND (nullif(meandewpointc, '') IS NULL OR (regexp_full_match(trim(nullif(meandewpointc, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(meandewpointc, '')) AS INTEGER) IS NOT NULL)) AND (nullif(mindewpointc, '') IS NULL OR (regexp_full_match(trim(nullif(mindewpointc, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(mindewpointc, '')) AS INTEGER) IS NOT NULL)) AND (nullif(maxhumidity, '') IS NULL OR (regexp_full_match(trim(nullif(maxhumidity, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(maxhumidity, '')) AS INTEGER) IS NOT NULL)) AND (nullif(meanhumidity, '') IS NULL OR (regexp_full_match(trim(nullif(meanhumidity, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(meanhumidity, '')) AS INTEGER) IS NOT NULL)) AND (nullif(minhumidity, '') IS NULL OR (regexp_full_match(trim(nullif(minhumidity, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(minhumidity, '')) AS INTEGER) IS NOT NULL)) AND (nullif(maxsealevelpressurehpa, '') IS NULL OR (regexp_full_match(trim(nullif(maxsealevelpressurehpa, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(maxsealevelpressurehpa, '')) AS INTEGER) IS NOT NULL)) AND (nullif(meansealevelpressurehpa, '') IS NULL OR (regexp_full_match(trim(nullif(meansealevelpressurehpa, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(meansealevelpressurehpa, '')) AS INTEGER) IS NOT NULL)) AND (nullif(minsealevelpressurehpa, '') IS NULL OR (regexp_full_match(trim(nullif(minsealevelpressurehpa, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(minsealevelpressurehpa, '')) AS INTEGER) IS NOT NULL)) AND (nullif(maxvisibilitykm, '') IS NULL OR (regexp_full_match(trim(nullif(maxvisibilitykm, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(maxvisibilitykm, '')) AS INTEGER) IS NOT NULL)) AND (nullif(meanvisibilitykm, '') IS NULL OR (regexp_full_match(trim(nullif(meanvisibilitykm, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(meanvisibilitykm, '')) AS INTEGER) IS NOT NULL)) AND (nullif(minvisibilitykm, '') IS NULL OR (regexp_full_match(trim(nullif(minvisibilitykm, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(minvisibilitykm, '')) AS INTEGER) IS NOT NULL)) AND (nullif(maxwindspeedkmh, '') IS NULL OR (regexp_full_match(trim(nullif(maxwindspeedkmh, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(maxwindspeedkmh, '')) AS INTEGER) IS NOT NULL)) AND (nullif(meanwindspeedkmh, '') IS NULL OR (regexp_full_match(trim(nullif(meanwindspeedkmh, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(meanwindspeedkmh, '')) AS INTEGER) IS NOT NULL)) AND (nullif(maxgustspeedkmh, '') IS NULL OR (regexp_full_match(trim(nullif(maxgustspeedkmh, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(maxgustspeedkmh, '')) AS INTEGER) IS NOT NULL)) AND (nullif(precipitationmm, '') IS NULL OR regexp_full_match(trim(nullif(precipitationmm, '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AND (nullif(cloudcover, '') IS NULL OR (regexp_full_match(trim(nullif(cloudcover, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(cloudcover, '')) AS INTEGER) IS NOT NULL)) AND (nullif(events, '') IS NULL OR length(nullif(events, '')) <= 50) AND (nullif(winddirdegrees, '') IS NULL OR (regexp_full_match(trim(nullif(winddirdegrees, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(winddirdegrees, '')) AS INTEGER) IS NOT NULL)) AND (nullif(state, '') IS NULL OR length(nullif(state, '')) <= 5))
SELECT CAST(nullif(date, '') AS DATE) AS date, CAST(trim(nullif(maxtemperaturec, '')) AS INTEGER) AS maxtemperaturec, CAST(trim(nullif(meantemperaturec, '')) AS INTEGER) AS meantemperaturec, CAST(trim(nullif(mintemperaturec, '')) AS INTEGER) AS mintemperaturec, CAST(trim(nullif(dewpointc, '')) AS INTEGER) AS dewpointc, CAST(trim(nullif(meandewpointc, '')) AS INTEGER) AS meandewpointc, CAST(trim(nullif(mindewpointc, '')) AS INTEGER) AS mindewpointc, CAST(trim(nullif(maxhumidity, '')) AS INTEGER) AS maxhumidity, CAST(trim(nullif(meanhumidity, '')) AS INTEGER) AS meanhumidity, CAST(trim(nullif(minhumidity, '')) AS INTEGER) AS minhumidity, CAST(trim(nullif(maxsealevelpressurehpa, '')) AS INTEGER) AS maxsealevelpressurehpa, CAST(trim(nullif(meansealevelpressurehpa, '')) AS INTEGER) AS meansealevelpressurehpa, CAST(trim(nullif(minsealevelpressurehpa, '')) AS INTEGER) AS minsealevelpressurehpa, CAST(trim(nullif(maxvisibilitykm, '')) AS INTEGER) AS maxvisibilitykm, CAST(trim(nullif(meanvisibilitykm, '')) AS INTEGER) AS meanvisibilitykm, CAST(trim(nullif(minvisibilitykm, '')) AS INTEGER) AS minvisibilitykm, CAST(trim(nullif(maxwindspeedkmh, '')) AS INTEGER) AS maxwindspeedkmh, CAST(trim(nullif(meanwindspeedkmh, '')) AS INTEGER) AS meanwindspeedkmh, CAST(trim(nullif(maxgustspeedkmh, '')) AS INTEGER) AS maxgustspeedkmh, CAST(trim(nullif(precipitationmm, '')) AS DECIMAL(38,18)) AS precipitationmm, CAST(trim(nullif(cloudcover, '')) AS INTEGER) AS cloudcover, nullif(events, '') AS events, CAST(trim(nullif(winddirdegrees, '')) AS INTEGER) AS winddirdegrees, nullif(state, '') AS state
FROM g
