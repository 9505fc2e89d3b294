-- The archive plus every fact row whose id it does not hold.
SELECT * FROM archived_records
UNION ALL
SELECT r.* FROM shop_records r WHERE r.id NOT IN (SELECT id FROM archived_records)
