-- product-page recommendation impressions, clicks and rate per store
WITH e AS (SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time_stamp) = 1),
g AS (
  SELECT store_id, count(*) FILTER (WHERE collection = 'product_detail_recommendation_visible') AS impressions,
         count(*) FILTER (WHERE collection = 'product_view_all_recommend_clicked') AS clicks
  FROM e GROUP BY store_id
)
SELECT store_id, impressions, clicks, CASE WHEN impressions > 0 THEN clicks / impressions END AS ctr FROM g
