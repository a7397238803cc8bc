-- devices linked through a shared email (trimmed, lower-cased) or account id, as components
WITH RECURSIVE nodes AS (
  SELECT DISTINCT device_id AS node FROM shop_events WHERE device_id IS NOT NULL
), links AS (
  SELECT DISTINCT device_id AS node, 'email:' || lower(trim(email_address)) AS grp FROM shop_events
  WHERE device_id IS NOT NULL AND lower(trim(email_address)) <> ''
  UNION
  SELECT DISTINCT device_id, 'user:' || user_id_db FROM shop_events
  WHERE device_id IS NOT NULL AND user_id_db IS NOT NULL AND user_id_db <> ''
), edges AS (
  SELECT DISTINCT a.node AS a, b.node AS b FROM links a JOIN links b ON a.grp = b.grp
), reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, r.other FROM reach r JOIN edges e ON e.a = r.node
), comp AS (
  SELECT node, min(other) AS identity_id FROM reach GROUP BY node
)
SELECT node AS device_id, identity_id, count(*) OVER (PARTITION BY identity_id) AS component_size FROM comp
