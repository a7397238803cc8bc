-- per locale suffix: products with a fetched url, listings and failures by bucket
WITH entries AS (
  SELECT * FROM {{locale_worklist}}
), worked AS (
  SELECT e.suffix, count(DISTINCT e.product_id) AS n FROM entries e JOIN {{classify_fetches}} c ON c.url = e.url
  WHERE c.outcome IS NOT NULL GROUP BY e.suffix
), obtained AS (
  SELECT suffix, count(*) AS n FROM {{first_successful_listing}} GROUP BY suffix
), failed AS (
  SELECT suffix, count(*) FILTER (bucket = '403') AS f403, count(*) FILTER (bucket = '404') AS f404,
         count(*) FILTER (bucket = '429') AS f429, count(*) FILTER (bucket = 'retries') AS retries,
         count(*) FILTER (bucket = 'other') AS other
  FROM {{route_fetch_errors}} GROUP BY suffix
)
SELECT s.suffix, coalesce(w.n, 0) AS products, coalesce(o.n, 0) AS listings, coalesce(f403, 0) AS failed_403,
       coalesce(f404, 0) AS failed_404, coalesce(f429, 0) AS failed_429, coalesce(retries, 0) AS failed_retries,
       coalesce(other, 0) AS failed_other
FROM (SELECT DISTINCT suffix FROM entries) s
LEFT JOIN worked w USING (suffix) LEFT JOIN obtained o USING (suffix) LEFT JOIN failed f USING (suffix)
