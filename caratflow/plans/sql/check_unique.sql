-- event ids occurring more than once
SELECT event_id AS value, count(*) AS n FROM shop_events
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
