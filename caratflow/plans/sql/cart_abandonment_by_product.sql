-- devices that added a product to the cart, and those that did not buy it from then on
WITH ev AS (
  SELECT * FROM shop_events WHERE collection = 'checkout_success'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time_stamp) = 1
), lines AS (
  SELECT event_id, time_stamp, order_id, ip, device_id, local_time, store_id,
         unnest(cart_products) AS line, unnest(range(1, len(cart_products) + 1)) AS position
  FROM ev
), norm AS (
  SELECT *, CASE WHEN regexp_full_match(order_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN CAST(round(TRY_CAST(order_id AS DECIMAL(38, 6))) AS DECIMAL(38, 0))::VARCHAR END AS norm_order
  FROM lines
), keep AS (
  SELECT * FROM norm
  WHERE norm_order IS NOT NULL AND line.product_id IS NOT NULL AND ip IS NOT NULL
  QUALIFY time_stamp = min(time_stamp) OVER (PARTITION BY norm_order, line.product_id, ip)
), added AS (
  SELECT product_id, device_id, min(time_stamp) AS first FROM shop_events
  WHERE collection = 'add_to_cart_action' AND product_id <> '' GROUP BY ALL
)
SELECT product_id, count(*) AS adders, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM keep k WHERE k.device_id = a.device_id AND k.line.product_id::VARCHAR = a.product_id AND k.time_stamp >= a.first
)) AS abandoners
FROM added a GROUP BY product_id
