-- every distinct cart price text parsed by the first matching of five rules
WITH t AS (
  SELECT DISTINCT p AS price_text FROM (SELECT unnest(cart_products).price AS p FROM shop_events)
  WHERE p IS NOT NULL
), r AS (
  SELECT price_text,
         CASE WHEN regexp_matches(price_text, '\..*,', 's') THEN 1
              WHEN regexp_matches(price_text, ',.*\.', 's') THEN 2
              WHEN strpos(price_text, '٫') > 0 AND strpos(price_text, '.') = 0 THEN 3
              WHEN strpos(price_text, ',') > 0 OR strpos(price_text, '.') > 0 THEN 4
              ELSE 5 END AS rule,
         replace(price_text, '''', '') AS plain,
         CASE WHEN strpos(price_text, ',') > 0 THEN ',' ELSE '.' END AS sep
  FROM t
), c AS (
  SELECT price_text, rule,
         CASE rule
           WHEN 1 THEN replace(regexp_replace(price_text, '[\\"''.]', '', 'g'), ',', '.')
           WHEN 2 THEN regexp_replace(price_text, '[\\"'',]', '', 'g')
           WHEN 3 THEN replace(regexp_replace(price_text, '[\\"]', '', 'g'), '٫', '.')
           -- one kind of separator here: split on it and rejoin; a group of
           -- 1-2 final digits is the fraction, a group of exactly 3 digits
           -- drops the separator before it, other separators stay
           WHEN 4 THEN array_to_string(list_transform(string_split(plain, sep), lambda g, i:
                         CASE WHEN i = 1 THEN g
                              WHEN i = len(string_split(plain, sep)) AND regexp_full_match(g, '[0-9]{1,2}')
                                THEN '.' || g
                              WHEN regexp_full_match(g, '[0-9]{3}') THEN g
                              ELSE sep || g END), '')
           ELSE regexp_replace(price_text, '[\\"'']', '', 'g') END AS cleaned
  FROM r
)
SELECT price_text,
       CASE WHEN regexp_full_match(cleaned, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cleaned AS DECIMAL(18, 6)) END AS price,
       CAST(rule AS INTEGER) AS price_format
FROM c
