-- colour codes of alloy option labels, named from the code list
WITH labels AS (
  SELECT o.value_label AS label FROM (SELECT unnest(option) AS o FROM shop_events) WHERE o.option_label = 'alloy'
), codes AS (
  SELECT DISTINCT split_part(label, '-', 1) AS code
  FROM labels
), names AS (SELECT DISTINCT code, name FROM option_code_names WHERE kind = 'color')
SELECT ('0x' || substr(md5(c.code), 1, 15))::BIGINT AS color_id, c.code AS color_code,
       coalesce(n.name, 'Undefined') AS color_name
FROM codes c LEFT JOIN names n ON n.code = c.code
WHERE c.code IS NOT NULL AND c.code <> ''
UNION ALL SELECT -1, 'Not Defined', 'Not Defined'
