-- recommendation clicks with a clicked position outside 1..10 (NULL passes)
SELECT event_id, recommendation_clicked_position FROM shop_events
WHERE recommendation_clicked_position < 1 OR recommendation_clicked_position > 10
