-- checkout lines of each sale at its earliest time (ties kept), order ids
-- normalised (decimal text rounded half away from zero to plain digits)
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
)
SELECT event_id, CAST(position AS INTEGER) AS position, time_stamp, norm_order AS order_id, ip AS ip_address,
       device_id, local_time, store_id, line.product_id, line.amount, line.option, line.price, line.currency
FROM keep
