-- One row per Record message and each rule of the typed record table it breaks.
WITH m AS (SELECT partition, "offset", decode(value) AS v FROM topic_messages WHERE topic = 'Record'),
     d AS (SELECT partition, "offset", coalesce(json_valid(v), false) AND CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.store') END AS store, CASE WHEN json_valid(v) THEN json_extract_string(v, '$.dayOfWeek') END AS dayofweek, CASE WHEN json_valid(v) THEN json_extract_string(v, '$.date') END AS date, CASE WHEN json_valid(v) THEN json_extract_string(v, '$.sales') END AS sales, CASE WHEN json_valid(v) THEN json_extract_string(v, '$.customers') END AS customers,
                  CASE WHEN json_valid(v) THEN json_extract_string(v, '$.open') END AS open, CASE WHEN json_valid(v) THEN json_extract_string(v, '$.promo') END AS promo, CASE WHEN json_valid(v) THEN json_extract_string(v, '$.schoolHoliday') END AS schoolholiday, CASE WHEN json_valid(v) THEN json_extract_string(v, '$.stateHoliday') END AS stateholiday
           FROM m),
     r AS (SELECT partition, "offset",
                  CASE WHEN NOT coalesce(ok, false) THEN ['undecodable'] ELSE list_filter([
                    CASE WHEN nullif(store, '') IS NULL THEN 'store_null' END,
                    CASE WHEN length(nullif(store, '')) > 10 THEN 'store_length' END,
                    CASE WHEN length(nullif(stateholiday, '')) > 1 THEN 'stateholiday_length' END,
                    CASE WHEN nullif(dayofweek, '') IS NOT NULL AND NOT (regexp_full_match(trim(nullif(dayofweek, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(dayofweek, '')) AS INTEGER) IS NOT NULL) THEN 'cast_dayofweek' END, CASE WHEN nullif(sales, '') IS NOT NULL AND NOT (regexp_full_match(trim(nullif(sales, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(sales, '')) AS INTEGER) IS NOT NULL) THEN 'cast_sales' END, CASE WHEN nullif(customers, '') IS NOT NULL AND NOT (regexp_full_match(trim(nullif(customers, '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(customers, '')) AS INTEGER) IS NOT NULL) THEN 'cast_customers' END,
                    CASE WHEN nullif(date, '') IS NOT NULL AND NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL) THEN 'cast_date' END,
                    CASE WHEN nullif(open, '') IS NOT NULL AND lower(trim(nullif(open, ''))) NOT IN ('t','true','y','yes','on','1','f','false','n','no','off','0') THEN 'cast_open' END, CASE WHEN nullif(promo, '') IS NOT NULL AND lower(trim(nullif(promo, ''))) NOT IN ('t','true','y','yes','on','1','f','false','n','no','off','0') THEN 'cast_promo' END, CASE WHEN nullif(schoolholiday, '') IS NOT NULL AND lower(trim(nullif(schoolholiday, ''))) NOT IN ('t','true','y','yes','on','1','f','false','n','no','off','0') THEN 'cast_schoolholiday' END
                  ], lambda x: x IS NOT NULL) END AS rules
           FROM d)
SELECT partition, "offset", unnest(rules) AS rule FROM r
