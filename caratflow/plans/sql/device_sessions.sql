-- per device, sessions split by gaps over 1800 seconds
WITH e AS (
  SELECT * FROM shop_events WHERE device_id IS NOT NULL AND time_stamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time_stamp) = 1
), g AS (
  SELECT *, CASE WHEN lag(time_stamp) OVER w IS NULL OR time_stamp - lag(time_stamp) OVER w > 1800 THEN 1 ELSE 0 END AS new
  FROM e WINDOW w AS (PARTITION BY device_id ORDER BY time_stamp, event_id)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY device_id ORDER BY time_stamp, event_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM g
)
SELECT device_id, CAST(session_no AS INTEGER) AS session_no, min(time_stamp) AS session_start,
       max(time_stamp) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE collection = 'view_product_detail') AS n_product_views,
       coalesce(bool_or(collection = 'checkout_success'), false) AS has_checkout
FROM s GROUP BY device_id, session_no
