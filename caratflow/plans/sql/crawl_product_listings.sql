-- one listing per (product, suffix) read from its chosen url's deciding attempt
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
attempts AS (
  SELECT url, attempt, status,
         nullif(regexp_extract(html, '(?s)var\s+react_data\s*=\s*(\{.*?\});', 1), '') AS payload_text
  FROM fetch_log
), parsed AS (
  SELECT *, CASE WHEN json_valid(payload_text) AND json_type(payload_text::JSON) = 'OBJECT'
                 THEN payload_text::JSON END AS payload
  FROM attempts
), judged AS (
  SELECT *,
         CASE json_type(payload, '$.product_id')
           WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.product_id') = 'true'
           WHEN 'BIGINT' THEN CAST(json_extract_string(payload, '$.product_id') AS DOUBLE) <> 0
           WHEN 'UBIGINT' THEN CAST(json_extract_string(payload, '$.product_id') AS DOUBLE) <> 0
           WHEN 'DOUBLE' THEN CAST(json_extract_string(payload, '$.product_id') AS DOUBLE) <> 0
           WHEN 'VARCHAR' THEN json_extract_string(payload, '$.product_id') <> ''
           WHEN 'ARRAY' THEN json_array_length(payload, '$.product_id') > 0
           WHEN 'OBJECT' THEN len(json_keys(payload, '$.product_id')) > 0
           ELSE false END AS valid
  FROM parsed
), outcomes AS (
  SELECT *, CASE WHEN status IN (404, 403) THEN CAST(status AS VARCHAR)
                 WHEN status = 429 THEN CASE WHEN attempt >= 3 THEN '429' END
                 WHEN status IS NULL THEN CASE WHEN attempt >= 3 THEN 'not load' END
                 WHEN coalesce(valid, false) THEN 'ok'
                 WHEN payload_text IS NOT NULL THEN 'href'
                 WHEN attempt >= 3 THEN 'fail many attempt' END AS outcome
  FROM judged
), decided AS (
  SELECT url, arg_min(outcome, attempt) FILTER (WHERE outcome IS NOT NULL) AS outcome,
         CAST(min(attempt) FILTER (WHERE outcome IS NOT NULL) AS INTEGER) AS attempts
  FROM outcomes GROUP BY url
),
entry_out AS (
  SELECT e.*, d.outcome, d.attempts FROM entries e JOIN decided d ON d.url = e.url WHERE d.outcome IS NOT NULL
), groups AS (
  SELECT product_id, suffix, min(position) FILTER (WHERE outcome = 'ok') AS first_ok,
         min(position) FILTER (WHERE outcome = '404') AS first_404,
         min(position) FILTER (WHERE outcome IN ('ok', '404')) AS stop_pos,
         arg_min(outcome, position) FILTER (WHERE outcome IN ('ok', '404')) AS stop_outcome
  FROM entry_out GROUP BY product_id, suffix
), chosen AS (
  SELECT e.* FROM entry_out e JOIN groups g USING (product_id, suffix)
  WHERE e.position = g.first_ok AND (g.first_404 IS NULL OR g.first_404 > g.first_ok)
)
SELECT c.product_id, c.suffix, c.url,
       json_extract_string(payload, '$.name') AS product_name,
       json_extract_string(payload, '$.sku') AS sku,
       CASE WHEN json_type(payload, '$.attribute_set_id') IN ('BIGINT', 'UBIGINT') OR (json_type(payload, '$.attribute_set_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.attribute_set_id'), '[+-]?[0-9]+')) THEN TRY_CAST(json_extract_string(payload, '$.attribute_set_id') AS BIGINT) END AS attribute_set_id,
       json_extract_string(payload, '$.attribute_set') AS attribute_set,
       json_extract_string(payload, '$.type_id') AS type_id,
       json_extract_string(payload, '$.min_price_format') AS min_price,
       json_extract_string(payload, '$.max_price_format') AS max_price,
       json_extract_string(payload, '$.gold_weight') AS gold_weight,
       json_extract_string(payload, '$.none_metal_weight') AS none_metal_weight,
       CASE WHEN json_type(payload, '$.fixed_silver_weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(payload, '$.fixed_silver_weight') AS DOUBLE) END AS fixed_silver_weight,
       json_extract_string(payload, '$.material_design') AS material_design,
       json_extract_string(payload, '$.collection') AS collection,
       json_extract_string(payload, '$.collection_id') AS collection_id,
       json_extract_string(payload, '$.product_type') AS product_type,
       json_extract_string(payload, '$.product_type_value') AS product_type_value,
       CASE WHEN json_type(payload, '$.category') IN ('BIGINT', 'UBIGINT') OR (json_type(payload, '$.category') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.category'), '[+-]?[0-9]+')) THEN TRY_CAST(json_extract_string(payload, '$.category') AS BIGINT) END AS category,
       json_extract_string(payload, '$.category_name') AS category_name,
       json_extract_string(payload, '$.store_code') AS store_code,
       json_extract_string(payload, '$.gender') AS gender,
       CASE WHEN len(list_filter(json_extract(payload, '$.options[*]'), lambda g: json_extract_string(g, '$.group') = 'stone')) > 0 THEN json_transform(json_extract(list_filter(json_extract(payload, '$.options[*]'), lambda g: json_extract_string(g, '$.group') = 'stone')[-1], '$.values'), '[{"option_id":"VARCHAR","option_type_id":"VARCHAR","sku":"VARCHAR","default_title":"VARCHAR","configure_quality":"VARCHAR","stone_group":"VARCHAR"}]') END AS stone,
       CASE WHEN len(list_filter(json_extract(payload, '$.options[*]'), lambda g: json_extract_string(g, '$.group') = 'color')) > 0 THEN json_transform(json_extract(list_filter(json_extract(payload, '$.options[*]'), lambda g: json_extract_string(g, '$.group') = 'color')[-1], '$.values'), '[{"option_id":"VARCHAR","option_type_id":"VARCHAR","colour":"VARCHAR","metal":"VARCHAR"}]') END AS color,
       CASE WHEN len(list_filter(json_extract(payload, '$.options[*]'), lambda g: json_extract_string(g, '$.group') = 'alloy')) > 0 THEN json_transform(json_extract(list_filter(json_extract(payload, '$.options[*]'), lambda g: json_extract_string(g, '$.group') = 'alloy')[-1], '$.values'), '[{"option_id":"VARCHAR","option_type_id":"VARCHAR","colour":"VARCHAR","metal":"VARCHAR"}]') END AS alloy
FROM chosen c JOIN judged j ON j.url = c.url AND j.attempt = c.attempts
