-- events whose screen resolution is NULL, copies included
SELECT event_id FROM shop_events WHERE resolution IS NULL
