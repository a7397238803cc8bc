-- pairs of products in one order, with the orders that hold both and either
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
), held AS (
  SELECT DISTINCT norm_order AS order_id, line.product_id AS product_id FROM keep
), orders AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT p.a, p.b, p.n, x.n, y.n
FROM (SELECT l.product_id AS a, r.product_id AS b, count(*) AS n
      FROM held l JOIN held r ON l.order_id = r.order_id AND l.product_id < r.product_id GROUP BY ALL) p
JOIN orders x ON x.product_id = p.a JOIN orders y ON y.product_id = p.b
