-- purchases of each shopper, over all devices that share an email or account
SELECT i.identity_id, any_value(i.component_size) AS devices, count(DISTINCT f.order_id) AS orders,
       sum(f.quantity)::BIGINT AS quantity, sum(f.total_in_usd) AS revenue,
       min(f.date_id) AS first_date, max(f.date_id) AS last_date
FROM {{fact_sales}} f JOIN {{customer_identity_components}} i ON i.device_id = f.customer_id
GROUP BY i.identity_id
