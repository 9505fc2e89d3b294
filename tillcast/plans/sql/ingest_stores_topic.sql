-- The store table loaded from every valid Store-topic message, repeats included.
WITH m AS (SELECT decode(value) AS v FROM topic_messages WHERE topic = 'Store'),
     d AS (SELECT coalesce(json_valid(v), false) AND CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.store') END AS store,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.storeType') END AS storetype,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.assortment') END AS assortment,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.competitionDistance') END AS competitiondistance,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.competitionOpenSinceMonth') END AS competitionopensincemonth,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.competitionOpenSinceYear') END AS competitionopensinceyear,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.promo2') END AS promo2,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.promo2SinceWeek') END AS promo2sinceweek,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.promo2SinceYear') END AS promo2sinceyear,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.promoInterval') END AS promointerval,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.storeState') END AS storestate
           FROM m),
     g AS (SELECT * FROM d WHERE ok AND (nullif(store, '') IS NULL OR length(nullif(store, '')) <= 10) AND (nullif(storetype, '') IS NULL OR length(nullif(storetype, '')) <= 1) AND (nullif(assortment, '') IS NULL OR length(nullif(assortment, '')) <= 1) AND (nullif(competitiondistance, '') IS NULL OR (regexp_full_match(trim(nullif(competitiondistance, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(competitiondistance, '')) AS INTEGER) IS NOT NULL)) AND (nullif(competitionopensincemonth, '') IS NULL OR (regexp_full_match(trim(nullif(competitionopensincemonth, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(competitionopensincemonth, '')) AS INTEGER) IS NOT NULL)) AND (nullif(competitionopensinceyear, '') IS NULL OR (regexp_full_match(trim(nullif(competitionopensinceyear, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(competitionopensinceyear, '')) AS INTEGER) IS NOT NULL)) AND (nullif(promo2, '') IS NULL OR lower(trim(nullif(promo2, ''))) IN ('t','true','y','yes','on','1','f','false','n','no','off','0')) AND (nullif(promo2sinceweek, '') IS NULL OR (regexp_full_match(trim(nullif(promo2sinceweek, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(promo2sinceweek, '')) AS INTEGER) IS NOT NULL)) AND (nullif(promo2sinceyear, '') IS NULL OR (regexp_full_match(trim(nullif(promo2sinceyear, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(promo2sinceyear, '')) AS INTEGER) IS NOT NULL)) AND (nullif(promointerval, '') IS NULL OR length(nullif(promointerval, '')) <= 50) AND (nullif(storestate, '') IS NULL OR length(nullif(storestate, '')) <= 5))
SELECT nullif(store, '') AS store, nullif(storetype, '') AS storetype, nullif(assortment, '') AS assortment, CAST(trim(nullif(competitiondistance, '')) AS INTEGER) AS competitiondistance, CAST(trim(nullif(competitionopensincemonth, '')) AS INTEGER) AS competitionopensincemonth, CAST(trim(nullif(competitionopensinceyear, '')) AS INTEGER) AS competitionopensinceyear, CASE WHEN lower(trim(nullif(promo2, ''))) IN ('t','true','y','yes','on','1') THEN true WHEN nullif(promo2, '') IS NOT NULL THEN false END AS promo2, CAST(trim(nullif(promo2sinceweek, '')) AS INTEGER) AS promo2sinceweek, CAST(trim(nullif(promo2sinceyear, '')) AS INTEGER) AS promo2sinceyear, nullif(promointerval, '') AS promointerval, nullif(storestate, '') AS storestate
FROM g
