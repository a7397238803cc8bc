-- recommended products opened within half an hour of seeing recommendations on a product's page
WITH seen AS (
  SELECT DISTINCT event_id, device_id, time_stamp AS t, product_id FROM shop_events
  WHERE collection = 'product_detail_recommendation_visible' AND product_id <> ''
), clicked AS (
  SELECT DISTINCT event_id, device_id, time_stamp AS t, recommendation_product_id FROM shop_events
  WHERE collection IN ('product_view_all_recommend_clicked', 'listing_page_recommendation_clicked')
    AND recommendation_product_id <> ''
)
SELECT s.product_id, c.recommendation_product_id, count(DISTINCT s.event_id) AS impressions,
       count(DISTINCT c.event_id) AS clicks, count(DISTINCT s.device_id) AS devices
FROM seen s JOIN clicked c ON s.device_id = c.device_id AND c.t BETWEEN s.t AND s.t + 1800
GROUP BY ALL
