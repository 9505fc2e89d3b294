-- Every row of the three tables as a keyless JSON message of text members on its topic.
SELECT 'Record' AS topic, CAST(NULL AS BLOB) AS key, encode(CAST(json_object('store', coalesce(CAST(store AS VARCHAR), ''), 'dayOfWeek', coalesce(CAST(dayofweek AS VARCHAR), ''), 'date', coalesce(CAST(date AS VARCHAR), ''), 'sales', coalesce(CAST(sales AS VARCHAR), ''), 'customers', coalesce(CAST(customers AS VARCHAR), ''), 'open', CASE WHEN open THEN '1' WHEN NOT open THEN '0' ELSE '' END, 'promo', CASE WHEN promo THEN '1' WHEN NOT promo THEN '0' ELSE '' END, 'schoolHoliday', CASE WHEN schoolholiday THEN '1' WHEN NOT schoolholiday THEN '0' ELSE '' END, 'stateHoliday', coalesce(CAST(stateholiday AS VARCHAR), '')) AS VARCHAR)) AS value FROM shop_records
UNION ALL
SELECT 'Store' AS topic, CAST(NULL AS BLOB) AS key, encode(CAST(json_object('store', coalesce(CAST(store AS VARCHAR), ''), 'storeType', coalesce(CAST(storetype AS VARCHAR), ''), 'assortment', coalesce(CAST(assortment AS VARCHAR), ''), 'competitionDistance', coalesce(CAST(competitiondistance AS VARCHAR), ''), 'competitionOpenSinceMonth', coalesce(CAST(competitionopensincemonth AS VARCHAR), ''), 'competitionOpenSinceYear', coalesce(CAST(competitionopensinceyear AS VARCHAR), ''), 'promo2', CASE WHEN promo2 THEN '1' WHEN NOT promo2 THEN '0' ELSE '' END, 'promo2SinceWeek', coalesce(CAST(promo2sinceweek AS VARCHAR), ''), 'promo2SinceYear', coalesce(CAST(promo2sinceyear AS VARCHAR), ''), 'promoInterval', coalesce(CAST(promointerval AS VARCHAR), ''), 'storeState', coalesce(CAST(storestate AS VARCHAR), '')) AS VARCHAR)) AS value FROM shop_profiles
UNION ALL
SELECT 'Weather' AS topic, CAST(NULL AS BLOB) AS key, encode(CAST(json_object('date', coalesce(CAST(date AS VARCHAR), ''), 'maxTemperatureC', coalesce(CAST(maxtemperaturec AS VARCHAR), ''), 'meanTemperatureC', coalesce(CAST(meantemperaturec AS VARCHAR), ''), 'minTemperatureC', coalesce(CAST(mintemperaturec AS VARCHAR), ''), 'dewPointC', coalesce(CAST(dewpointc AS VARCHAR), ''), 'meanDewPointC', coalesce(CAST(meandewpointc AS VARCHAR), ''), 'minDewpointC', coalesce(CAST(mindewpointc AS VARCHAR), ''), 'maxHumidity', coalesce(CAST(maxhumidity AS VARCHAR), ''), 'meanHumidity', coalesce(CAST(meanhumidity AS VARCHAR), ''), 'minHumidity', coalesce(CAST(minhumidity AS VARCHAR), ''), 'maxSeaLevelPressurehPa', coalesce(CAST(maxsealevelpressurehpa AS VARCHAR), ''), 'meanSeaLevelPressurehPa', coalesce(CAST(meansealevelpressurehpa AS VARCHAR), ''), 'minSeaLevelPressurehPa', coalesce(CAST(minsealevelpressurehpa AS VARCHAR), ''), 'maxVisibilityKm', coalesce(CAST(maxvisibilitykm AS VARCHAR), ''), 'meanVisibilityKm', coalesce(CAST(meanvisibilitykm AS VARCHAR), ''), 'minVisibilityKm', coalesce(CAST(minvisibilitykm AS VARCHAR), ''), 'maxWindSpeedKmH', coalesce(CAST(maxwindspeedkmh AS VARCHAR), ''), 'meanWindSpeedKmH', coalesce(CAST(meanwindspeedkmh AS VARCHAR), ''), 'maxGustSpeedKmH', coalesce(CAST(maxgustspeedkmh AS VARCHAR), ''), 'precipitationMm', coalesce(CASE WHEN CAST(precipitationmm AS VARCHAR) LIKE '%.%' THEN rtrim(rtrim(CAST(precipitationmm AS VARCHAR), '0'), '.') ELSE CAST(precipitationmm AS VARCHAR) END, ''), 'cloudCover', coalesce(CAST(cloudcover AS VARCHAR), ''), 'events', coalesce(CAST(events AS VARCHAR), ''), 'windDirDegrees', coalesce(CAST(winddirdegrees AS VARCHAR), ''), 'state', coalesce(CAST(state AS VARCHAR), '')) AS VARCHAR)) AS value FROM state_weather
