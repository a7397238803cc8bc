-- option elements of sold lines without an equal pair of ids in the product's picked listing
WITH elements AS (
  SELECT event_id, position, order_id, product_id, unnest(option) AS o, unnest(range(1, len(option) + 1)) AS option_position
  FROM {{earliest_checkouts}}
), picked AS (
  SELECT product_id, stone, color, alloy FROM {{pick_product_listing}}
), offered AS (
  SELECT product_id, s.option_id AS option_id, s.option_type_id AS type_id FROM (SELECT product_id, unnest(stone) AS s FROM picked)
  UNION SELECT product_id, s.option_id, s.option_type_id FROM (SELECT product_id, unnest(color) AS s FROM picked)
  UNION SELECT product_id, s.option_id, s.option_type_id FROM (SELECT product_id, unnest(alloy) AS s FROM picked)
)
SELECT event_id, position, option_position::INT AS option_position, order_id, product_id,
       o.option_label, o.option_id, o.value_label, o.value_id
FROM elements e
WHERE NOT EXISTS (SELECT 1 FROM offered c WHERE c.product_id = e.product_id::VARCHAR AND c.option_id = e.o.option_id::VARCHAR
                  AND c.type_id = e.o.value_id::VARCHAR)
