-- one final outcome per url from its fetch attempts
WITH attempts AS (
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
)
SELECT url, outcome, attempts FROM decided
