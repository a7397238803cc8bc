-- checkout lines per (store, price rule) and how many prices are unreadable
WITH e AS (
  SELECT * FROM shop_events WHERE collection = 'checkout_success'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time_stamp) = 1
), l AS (
  SELECT store_id, unnest(cart_products).price AS price_text FROM e
), r AS (
  SELECT store_id, price_text,
         CASE WHEN regexp_matches(price_text, '\..*,', 's') THEN 1
              WHEN regexp_matches(price_text, ',.*\.', 's') THEN 2
              WHEN strpos(price_text, '٫') > 0 AND strpos(price_text, '.') = 0 THEN 3
              WHEN strpos(price_text, ',') > 0 OR strpos(price_text, '.') > 0 THEN 4
              ELSE 5 END AS rule,
         replace(price_text, '''', '') AS plain,
         CASE WHEN strpos(price_text, ',') > 0 THEN ',' ELSE '.' END AS sep
  FROM l WHERE price_text IS NOT NULL
), c AS (
  SELECT store_id, rule,
         CASE rule
           WHEN 1 THEN replace(regexp_replace(price_text, '[\\"''.]', '', 'g'), ',', '.')
           WHEN 2 THEN regexp_replace(price_text, '[\\"'',]', '', 'g')
           WHEN 3 THEN replace(regexp_replace(price_text, '[\\"]', '', 'g'), '٫', '.')
           WHEN 4 THEN array_to_string(list_transform(string_split(plain, sep), lambda g, i:
                         CASE WHEN i = 1 THEN g
                              WHEN i = len(string_split(plain, sep)) AND regexp_full_match(g, '[0-9]{1,2}')
                                THEN '.' || g
                              WHEN regexp_full_match(g, '[0-9]{3}') THEN g
                              ELSE sep || g END), '')
           ELSE regexp_replace(price_text, '[\\"'']', '', 'g') END AS cleaned
  FROM r
)
SELECT store_id, CAST(rule AS INTEGER) AS price_format, count(*) AS n_lines,
       count(*) FILTER (WHERE NOT regexp_full_match(cleaned, '-?[0-9]+(\.[0-9]+)?')
                          OR TRY_CAST(cleaned AS DECIMAL(18, 6)) IS NULL) AS n_unreadable
FROM c GROUP BY store_id, rule
