-- distinct (event type, product, url) pairs revealed by product-page events
SELECT DISTINCT collection, pid AS product_id, url FROM (
  SELECT collection, viewing_product_id AS pid, referrer_url AS url FROM shop_events
  WHERE collection = 'product_view_all_recommend_clicked'
  UNION ALL
  SELECT collection, product_id, current_url FROM shop_events
  WHERE collection IN ('view_product_detail', 'select_product_option', 'select_product_option_quality',
                       'add_to_cart_action', 'product_detail_recommendation_visible',
                       'product_detail_recommendation_noticed')
  UNION ALL
  SELECT collection, viewing_product_id, current_url FROM shop_events
  WHERE collection IN ('view_product_detail', 'select_product_option', 'select_product_option_quality',
                       'add_to_cart_action', 'product_detail_recommendation_visible',
                       'product_detail_recommendation_noticed')
) WHERE pid IS NOT NULL AND pid <> '' AND url IS NOT NULL AND url <> ''
