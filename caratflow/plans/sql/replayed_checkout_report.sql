-- orders whose checkout success was recorded more than once
WITH e AS (
  SELECT * FROM shop_events WHERE collection = 'checkout_success'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time_stamp) = 1
), n AS (
  SELECT order_id AS raw, time_stamp,
         CASE WHEN regexp_full_match(order_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(round(TRY_CAST(order_id AS DECIMAL(38, 6))) AS DECIMAL(38, 0))::VARCHAR END AS order_id
  FROM e
)
SELECT order_id, count(*) AS n_events, min(time_stamp) AS first_seen, max(time_stamp) AS last_seen,
       count(DISTINCT raw) AS n_raw_forms
FROM n WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
