-- distinct devices per store reaching each funnel stage
SELECT store_id,
       count(DISTINCT device_id) FILTER (WHERE collection = 'view_product_detail') AS viewers,
       count(DISTINCT device_id) FILTER (WHERE collection = 'add_to_cart_action') AS adders,
       count(DISTINCT device_id) FILTER (WHERE collection = 'checkout') AS checkouts,
       count(DISTINCT device_id) FILTER (WHERE collection = 'checkout_success') AS buyers
FROM shop_events WHERE device_id IS NOT NULL GROUP BY store_id
