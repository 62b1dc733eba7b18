SELECT seller_state, customer_state, count() AS order_count, mean(delivery_days) AS average_delivery_days,
       list(delivery_days ORDER BY delivery_days)[(count() + 1) // 2] AS median_delivery_days,
       list(delivery_days ORDER BY delivery_days)[(9 * count() + 9) // 10] AS p90_delivery_days,
       mean(is_late_delivery::INT) AS late_share
FROM delivered_orders
JOIN (SELECT DISTINCT order_id, seller_state FROM order_items JOIN stg_sellers USING (seller_id)) USING (order_id)
WHERE delivery_days IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY 1, 2
