-- one row per listing and span of time with unchanged prices
WITH files AS (
  SELECT file_name, written_at, content::JSON AS j FROM crawl_files WHERE json_valid(content)
), docs AS (
  SELECT file_name, written_at, unnest(d) AS doc, unnest(range(len(d))) AS doc_pos
  FROM (SELECT file_name, written_at,
               CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') ELSE [j] END AS d FROM files)
), copies AS (
  SELECT d.file_name, d.written_at, d.doc_pos, json_extract_string(d.doc, '$.product_id') AS product_id, m.key AS suffix,
         json_extract_string(m.value, '$.min_price') AS min_price, json_extract_string(m.value, '$.max_price') AS max_price
  FROM docs d, json_each(d.doc) m
  WHERE json_type(d.doc) = 'OBJECT' AND json_type(m.value) = 'OBJECT'
), last_copies AS (
  SELECT * FROM copies WHERE product_id IS NOT NULL AND product_id <> ''
  QUALIFY row_number() OVER (PARTITION BY product_id, suffix, written_at ORDER BY file_name DESC, doc_pos DESC) = 1
), starts AS (
  SELECT * FROM last_copies
  WINDOW w AS (PARTITION BY product_id, suffix ORDER BY written_at)
  QUALIFY row_number() OVER w = 1 OR min_price IS DISTINCT FROM lag(min_price) OVER w
          OR max_price IS DISTINCT FROM lag(max_price) OVER w
), history AS (
  SELECT product_id, suffix, CAST(row_number() OVER w AS INTEGER) AS version, min_price, max_price,
         written_at AS valid_from, lead(written_at) OVER w AS valid_to
  FROM starts WINDOW w AS (PARTITION BY product_id, suffix ORDER BY written_at)
)
SELECT * FROM history
