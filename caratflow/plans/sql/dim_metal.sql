-- metal codes of alloy option labels: after the first '-', up to the first '&'
WITH labels AS (
  SELECT o.value_label AS label FROM (SELECT unnest(option) AS o FROM shop_events) WHERE o.option_label = 'alloy'
), parts AS (
  SELECT label, strpos(label, '-') + 1 AS start, strpos(label, '&') AS amp FROM labels
), codes AS (
  SELECT DISTINCT CASE WHEN amp = 0 THEN substr(label, start)
                       WHEN amp < start THEN ''
                       ELSE substr(label, start, amp - start) END AS code
  FROM parts
), names AS (SELECT DISTINCT code, name FROM option_code_names WHERE kind = 'metal')
SELECT ('0x' || substr(md5(c.code), 1, 15))::BIGINT AS metal_id, c.code AS metal_code,
       coalesce(n.name, 'Undefined') AS metal_name
FROM codes c LEFT JOIN names n ON n.code = c.code
WHERE c.code IS NOT NULL AND c.code <> ''
UNION ALL SELECT -1, 'Not Defined', 'Not Defined'
