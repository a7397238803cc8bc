-- the twenty addresses with the most distinct events
WITH e AS (SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time_stamp) = 1),
per AS (SELECT ip, count(*) AS n_events, count(DISTINCT device_id) AS n_devices FROM e WHERE ip IS NOT NULL GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, ip) AS INTEGER) AS rank, ip, n_events, n_devices
FROM per ORDER BY n_events DESC, ip LIMIT 20
