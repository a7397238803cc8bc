-- sold cart lines with the listed prices at the time of sale
WITH ev AS (
  SELECT * FROM shop_events WHERE collection = 'checkout_success'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time_stamp) = 1
), lines AS (
  SELECT event_id, time_stamp, order_id, ip, device_id, local_time, store_id, current_url,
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
), files AS (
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
), urls AS (
  SELECT DISTINCT current_url AS url FROM shop_events WHERE current_url IS NOT NULL
), h AS (
  SELECT url, lower(regexp_extract(CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3)
                                        ELSE url END, '^[^/?#:]*')) AS host
  FROM urls
), m AS (
  SELECT h.url, h.host, max(len(string_split(s.suffix, '.'))) AS k
  FROM h LEFT JOIN public_suffixes s ON h.host = s.suffix OR ends_with(h.host, '.' || s.suffix)
  GROUP BY h.url, h.host
), p AS (SELECT url, string_split(host, '.') AS labels, coalesce(k, 0) AS k FROM m), domains AS (
  SELECT url, CASE WHEN k > 0 THEN array_to_string(labels[len(labels) - k + 1:], '.') ELSE '' END AS suffix FROM p
), sold AS (
  SELECT k.event_id, CAST(k.position AS INTEGER) AS position, k.line.product_id AS product_id, d.suffix, k.line.price AS price,
         to_timestamp(k.time_stamp) AS sold_at
  FROM keep k LEFT JOIN domains d ON d.url = k.current_url
)
SELECT l.event_id, l.position, l.product_id, l.suffix, l.price, h.version, h.min_price, h.max_price,
       CASE WHEN h.version IS NOT NULL THEN h.valid_from <= l.sold_at END AS known_then
FROM sold l LEFT JOIN history h ON h.product_id = l.product_id::VARCHAR AND h.suffix = l.suffix
QUALIFY row_number() OVER (PARTITION BY l.event_id, l.position
                           ORDER BY h.valid_from <= l.sold_at DESC,
                                    CASE WHEN h.valid_from <= l.sold_at THEN -h.version ELSE h.version END) = 1
