-- the ten most viewed products (exact counts of distinct view events)
WITH e AS (SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time_stamp) = 1),
v AS (SELECT product_id, count(*) AS views FROM e
      WHERE collection = 'view_product_detail' AND product_id IS NOT NULL AND product_id <> '' GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS rank, product_id, views
FROM v ORDER BY views DESC, product_id LIMIT 10
