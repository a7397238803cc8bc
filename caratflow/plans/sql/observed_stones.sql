-- lower-cased stone values chosen in page options, and diamond values
WITH o AS (SELECT unnest(option) AS o FROM shop_events)
SELECT DISTINCT stone_sku FROM (
  SELECT lower(o.value_label) AS stone_sku FROM o
  WHERE o.option_label IS NOT NULL AND o.option_label NOT IN ('alloy', 'pear')
    AND o.value_label IS NOT NULL AND o.value_label <> ''
  UNION ALL
  SELECT lower(o.diamond) FROM o WHERE o.diamond IS NOT NULL
)
