-- host of each current_url split into subdomain, domain and longest public suffix
WITH urls AS (SELECT DISTINCT current_url AS url FROM shop_events WHERE current_url IS NOT NULL),
h AS (
  SELECT url, lower(regexp_extract(CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3)
                                        ELSE url END, '^[^/?#:]*')) AS host
  FROM urls
), m AS (
  SELECT h.url, h.host, max(len(string_split(s.suffix, '.'))) AS k
  FROM h LEFT JOIN public_suffixes s ON h.host = s.suffix OR ends_with(h.host, '.' || s.suffix)
  GROUP BY h.url, h.host
), p AS (SELECT url, string_split(host, '.') AS labels, coalesce(k, 0) AS k FROM m)
SELECT url,
       CASE WHEN len(labels) - k - 1 > 0 THEN array_to_string(labels[1:len(labels) - k - 1], '.') ELSE '' END AS subdomain,
       CASE WHEN k >= len(labels) THEN '' ELSE labels[len(labels) - k] END AS domain,
       CASE WHEN k > 0 THEN array_to_string(labels[len(labels) - k + 1:], '.') ELSE '' END AS suffix
FROM p
