-- worklist products with no stored listing
WITH pairs AS (
  SELECT DISTINCT pid AS product_id, url FROM (
    SELECT viewing_product_id AS pid, referrer_url AS url FROM shop_events
    WHERE collection = 'product_view_all_recommend_clicked'
    UNION ALL
    SELECT product_id, current_url FROM shop_events
    WHERE collection IN ('view_product_detail', 'select_product_option', 'select_product_option_quality',
                         'add_to_cart_action', 'product_detail_recommendation_visible',
                         'product_detail_recommendation_noticed')
    UNION ALL
    SELECT viewing_product_id, current_url FROM shop_events
    WHERE collection IN ('view_product_detail', 'select_product_option', 'select_product_option_quality',
                         'add_to_cart_action', 'product_detail_recommendation_visible',
                         'product_detail_recommendation_noticed')
  ) WHERE pid IS NOT NULL AND pid <> '' AND url IS NOT NULL AND url <> '' AND url NOT LIKE '%checkout%'
), h AS (
  SELECT product_id, url, lower(regexp_extract(CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3)
                                                    ELSE url END, '^[^/?#:]*')) AS host
  FROM pairs
), m AS (
  SELECT h.product_id, h.url, h.host, coalesce(max(len(string_split(s.suffix, '.'))), 0) AS k
  FROM h LEFT JOIN public_suffixes s ON h.host = s.suffix OR ends_with(h.host, '.' || s.suffix)
  GROUP BY h.product_id, h.url, h.host
), p AS (SELECT product_id, url, string_split(host, '.') AS labels, k FROM m),
kept AS (
  SELECT product_id, url, CASE WHEN k > 0 THEN array_to_string(labels[len(labels) - k + 1:], '.') ELSE '' END AS suffix
  FROM p WHERE len(labels) - k - 1 <= 0 OR array_to_string(labels[1:len(labels) - k - 1], '.') = 'www'
), entries AS (
  SELECT product_id, suffix, CAST(row_number() OVER (PARTITION BY product_id, suffix ORDER BY url) AS INTEGER) AS position, url
  FROM kept
),
files AS (
  SELECT file_name, written_at, content::JSON AS j FROM crawl_files WHERE json_valid(content)
), docs AS (
  SELECT file_name, written_at, unnest(d) AS doc, unnest(range(len(d))) AS doc_pos
  FROM (SELECT file_name, written_at,
               CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') ELSE [j] END AS d FROM files)
), members AS (
  SELECT d.file_name, d.written_at, d.doc_pos, json_extract_string(d.doc, '$.product_id') AS product_id,
         m.key AS suffix, m.value AS listing
  FROM docs d, json_each(d.doc) m
  WHERE json_type(d.doc) = 'OBJECT' AND json_type(m.value) = 'OBJECT'
), all_listings AS (
  SELECT file_name, written_at, doc_pos, product_id, suffix,
         json_extract_string(listing, '$.product_name') AS product_name,
         json_extract_string(listing, '$.sku') AS sku,
         CASE WHEN json_type(listing, '$.attribute_set_id') IN ('BIGINT', 'UBIGINT')
                   OR (json_type(listing, '$.attribute_set_id') = 'VARCHAR'
                       AND regexp_full_match(json_extract_string(listing, '$.attribute_set_id'), '[+-]?[0-9]+'))
              THEN TRY_CAST(json_extract_string(listing, '$.attribute_set_id') AS BIGINT) END AS attribute_set_id,
         json_extract_string(listing, '$.attribute_set') AS attribute_set,
         json_extract_string(listing, '$.type_id') AS type_id,
         json_extract_string(listing, '$.min_price') AS min_price,
         json_extract_string(listing, '$.max_price') AS max_price,
         json_extract_string(listing, '$.gold_weight') AS gold_weight,
         json_extract_string(listing, '$.none_metal_weight') AS none_metal_weight,
         CASE WHEN json_type(listing, '$.fixed_silver_weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(listing, '$.fixed_silver_weight') AS DOUBLE) END AS fixed_silver_weight,
         json_extract_string(listing, '$.material_design') AS material_design,
         json_extract_string(listing, '$.collection') AS collection,
         json_extract_string(listing, '$.collection_id') AS collection_id,
         json_extract_string(listing, '$.product_type') AS product_type,
         json_extract_string(listing, '$.product_type_value') AS product_type_value,
         CASE WHEN json_type(listing, '$.category') IN ('BIGINT', 'UBIGINT')
                   OR (json_type(listing, '$.category') = 'VARCHAR'
                       AND regexp_full_match(json_extract_string(listing, '$.category'), '[+-]?[0-9]+'))
              THEN TRY_CAST(json_extract_string(listing, '$.category') AS BIGINT) END AS category,
         json_extract_string(listing, '$.category_name') AS category_name,
         json_extract_string(listing, '$.store_code') AS store_code,
         json_extract_string(listing, '$.gender') AS gender,
         CASE WHEN json_type(listing, '$.stone') = 'ARRAY' THEN json_transform(json_extract(listing, '$.stone'),
           '[{"option_id":"VARCHAR","option_type_id":"VARCHAR","sku":"VARCHAR","default_title":"VARCHAR","configure_quality":"VARCHAR","stone_group":"VARCHAR"}]') END AS stone,
         CASE WHEN json_type(listing, '$.color') = 'ARRAY' THEN json_transform(json_extract(listing, '$.color'),
           '[{"option_id":"VARCHAR","option_type_id":"VARCHAR","colour":"VARCHAR","metal":"VARCHAR"}]') END AS color,
         CASE WHEN json_type(listing, '$.alloy') = 'ARRAY' THEN json_transform(json_extract(listing, '$.alloy'),
           '[{"option_id":"VARCHAR","option_type_id":"VARCHAR","colour":"VARCHAR","metal":"VARCHAR"}]') END AS alloy,
         CASE WHEN json_type(listing, '$.media_image') <> 'NULL' THEN json_extract(listing, '$.media_image')::VARCHAR END AS media_image,
         CASE WHEN json_type(listing, '$.media_video') <> 'NULL' THEN json_extract(listing, '$.media_video')::VARCHAR END AS media_video
  FROM members WHERE product_id IS NOT NULL AND product_id <> ''
), listings AS (
  SELECT * EXCLUDE (file_name, written_at, doc_pos) FROM all_listings
  QUALIFY row_number() OVER (PARTITION BY product_id, suffix ORDER BY written_at DESC, file_name DESC, doc_pos DESC) = 1
)
SELECT DISTINCT product_id FROM entries WHERE product_id NOT IN (SELECT product_id FROM listings)
