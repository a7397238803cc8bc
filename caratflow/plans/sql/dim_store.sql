-- every store id with its display name, plus the unknown member
SELECT store_id, 'Store ' || store_id AS store_name FROM (SELECT DISTINCT store_id FROM shop_events)
UNION ALL SELECT '-1', 'Not Defined'
