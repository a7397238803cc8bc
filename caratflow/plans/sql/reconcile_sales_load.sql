-- every checkout line with the sale it belongs to, or why it belongs to none
WITH ev AS (
  SELECT DISTINCT event_id, time_stamp, order_id, ip, cart_products FROM shop_events WHERE collection = 'checkout_success'
), lines AS (
  SELECT event_id, order_id, ip, unnest(cart_products).product_id AS product_id,
         unnest(range(1, len(cart_products) + 1)) AS position
  FROM ev
), earliest AS (
  SELECT * FROM {{earliest_checkouts}}
), fact AS (
  SELECT * FROM {{fact_sales}}
)
SELECT l.event_id, l.position::INT AS position,
       CASE WHEN l.order_id IS NULL OR TRY_CAST(l.order_id AS DOUBLE) IS NULL THEN 'no_order'
            WHEN l.product_id IS NULL THEN 'no_product'
            WHEN e.event_id IS NULL THEN 'replay'
            WHEN f.sale_id IS NULL THEN 'unpriced' ELSE 'sold' END AS outcome,
       f.sale_id
FROM lines l
LEFT JOIN earliest e ON e.event_id = l.event_id AND e.position = l.position
LEFT JOIN fact f ON f.order_id = e.order_id AND f.product_id = e.product_id AND f.ip_address = e.ip_address
