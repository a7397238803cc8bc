-- per product, sorted distinct crawlable urls (no checkout, bare or www host)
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
), p AS (SELECT product_id, url, string_split(host, '.') AS labels, k FROM m)
SELECT product_id, list_sort(list(url)) AS list_url FROM p
WHERE len(labels) - k - 1 <= 0 OR array_to_string(labels[1:len(labels) - k - 1], '.') = 'www'
GROUP BY product_id
