-- one row per cart line of each distinct checkout_success event
WITH ev AS (
  SELECT * FROM shop_events WHERE collection = 'checkout_success'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time_stamp) = 1
), lines AS (
  SELECT event_id, time_stamp, order_id, ip, device_id, local_time, store_id,
         unnest(cart_products) AS line, unnest(range(1, len(cart_products) + 1)) AS position
  FROM ev
)
SELECT event_id, CAST(position AS INTEGER) AS position, time_stamp, order_id, ip AS ip_address, device_id,
       local_time, store_id, line.product_id, line.amount, line.option, line.price, line.currency
FROM lines
