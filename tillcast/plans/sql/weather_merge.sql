-- Per-state weather rows coded by state; two states dropped, Bremen folded into Niedersachsen.
WITH s AS (SELECT *, regexp_extract(file_name, '^(.*)\.csv$', 1) AS stem FROM weather_readings)
SELECT date, maxTemperatureC, meanTemperatureC, minTemperatureC, dewPointC, meanDewPointC, minDewpointC,
       maxHumidity, meanHumidity, minHumidity, maxSeaLevelPressurehPa, meanSeaLevelPressurehPa,
       minSeaLevelPressurehPa, maxVisibilityKm, meanVisibilityKm, minVisibilityKm, maxWindSpeedKmH,
       meanWindSpeedKmH, maxGustSpeedKmH, precipitationMm, cloudCover, events, windDirDegrees,
       CASE stem WHEN 'BadenWuerttemberg' THEN 'BW' WHEN 'Bayern' THEN 'BY' WHEN 'Berlin' THEN 'BE'
                 WHEN 'Hamburg' THEN 'HH' WHEN 'Hessen' THEN 'HE' WHEN 'Niedersachsen' THEN 'HB,NI'
                 WHEN 'Bremen' THEN 'HB,NI' WHEN 'NordrheinWestfalen' THEN 'NW' WHEN 'RheinlandPfalz' THEN 'RP'
                 WHEN 'Saarland' THEN 'SL' WHEN 'Sachsen' THEN 'SN' WHEN 'SachsenAnhalt' THEN 'ST'
                 WHEN 'SchleswigHolstein' THEN 'SH' WHEN 'Thueringen' THEN 'TH' END AS state
FROM s WHERE stem NOT IN ('Brandenburg', 'MecklenburgVorpommern')
