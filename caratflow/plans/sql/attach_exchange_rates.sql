-- USD rate of each earliest checkout line by its exact raw currency symbol
WITH ev AS (
  SELECT * FROM shop_events WHERE collection = 'checkout_success'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time_stamp) = 1
), lines AS (
  SELECT event_id, time_stamp, order_id, ip, unnest(cart_products) AS line,
         unnest(range(1, len(cart_products) + 1)) AS position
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
SELECT k.event_id, CAST(k.position AS INTEGER) AS position,
       coalesce(nullif(k.line.currency, ''), '$') AS currency,
       CAST(coalesce(r.exchange_rate, 1) AS DOUBLE) AS exchange_rate_to_usd,
       r.symbol IS NOT NULL AS rate_matched
FROM keep k LEFT JOIN currency_rates r ON r.symbol = k.line.currency
