-- one row per raw stone sku of the picked listings with its best title
WITH files AS (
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
), tiers AS (
  SELECT *, CASE WHEN starts_with(min_price, '$') THEN 1
                 WHEN regexp_full_match(product_name, '[A-Za-z0-9 \t\n\r\f.,-]+') THEN 2 ELSE 3 END AS tier
  FROM listings
), picked AS (
  SELECT product_id, tier,
         coalesce(nullif(suffix, ''), 'Not Defined') AS suffix,
         coalesce(nullif(product_name, ''), 'Not Defined') AS product_name,
         coalesce(nullif(sku, ''), 'Not Defined') AS sku,
         coalesce(attribute_set_id, -1) AS attribute_set_id,
         coalesce(nullif(type_id, ''), 'Not Defined') AS type_id,
         coalesce(nullif(min_price, ''), 'Not Defined') AS min_price,
         coalesce(nullif(max_price, ''), 'Not Defined') AS max_price,
         coalesce(nullif(collection_id, ''), 'Not Defined') AS collection_id,
         coalesce(nullif(product_type_value, ''), 'Not Defined') AS product_type_value,
         coalesce(category, -1) AS category,
         coalesce(nullif(store_code, ''), '-1') AS store_code,
         CASE WHEN tier = 3 AND gender = 'false' THEN 'Not Defined' ELSE coalesce(nullif(gender, ''), 'Not Defined') END AS gender,
         stone, color, alloy
  FROM tiers WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY tier,
            CASE tier WHEN 1 THEN min_price WHEN 2 THEN product_name ELSE '' END, suffix) = 1
), stone_elems AS (
  SELECT unnest(stone, recursive := true) FROM picked
), catalog AS (
  SELECT lower(sku) AS sku,
         arg_min(default_title, (CASE WHEN default_title IN ('Black Diamond', 'Zirconia', 'Brilliant', 'Fire Opal',
                                        'Green Diamond', 'Sapphire', 'Smoky Quartz', 'Sultan Stone') THEN 0 ELSE 1 END,
                                 length(default_title), default_title)) AS default_title,
         min(configure_quality) AS configure_quality, min(stone_group) AS stone_group
  FROM stone_elems GROUP BY sku
)
SELECT * FROM catalog
