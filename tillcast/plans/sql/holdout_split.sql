-- Seeded split: test when the first eight hex digits of md5('42:' || id), modulo 100, are below 20.
WITH t AS (SELECT id FROM shop_records
           WHERE event_timestamp IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL)
SELECT id, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 20
                THEN 'test' ELSE 'train' END AS split
FROM t
