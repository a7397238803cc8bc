-- distinct device and visitor attributes, plus the unknown member
SELECT DISTINCT coalesce(device_id, '-1') AS customer_id,
       coalesce(nullif(email_address, ''), 'Not Defined') AS email_address,
       coalesce(nullif(user_agent, ''), 'Not Defined') AS user_agent,
       coalesce(nullif(user_id_db, ''), 'Not Defined') AS user_id_db,
       coalesce(nullif(resolution, ''), 'Not Defined') AS resolution
FROM shop_events
UNION ALL SELECT '-1', 'Not Defined', 'Not Defined', 'Not Defined', 'Not Defined'
