-- Record messages whose value is a JSON object, fields as sent.
WITH m AS (SELECT partition, "offset", key, decode(value) AS v FROM topic_messages WHERE topic = 'Record')
SELECT partition, "offset", CAST(NULL AS VARCHAR) AS key_text,
       json_extract_string(v, '$.store') AS store, json_extract_string(v, '$.dayOfWeek') AS dayofweek, json_extract_string(v, '$.date') AS date, json_extract_string(v, '$.sales') AS sales, json_extract_string(v, '$.customers') AS customers,
       json_extract_string(v, '$.open') AS open, json_extract_string(v, '$.promo') AS promo, json_extract_string(v, '$.schoolHoliday') AS schoolholiday, json_extract_string(v, '$.stateHoliday') AS stateholiday
FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'
