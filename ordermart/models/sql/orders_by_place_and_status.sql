SELECT customer_state, customer_city, order_status, count() AS order_count,
       sum(total_payment_value)::DECIMAL(22, 2) AS total_payment_value,
       count() FILTER (order_id IN (SELECT order_id FROM order_reviews)) AS reviewed_order_count,
       count() FILTER (is_late_delivery) AS late_delivery_count
FROM int_orders_enriched
GROUP BY ALL
