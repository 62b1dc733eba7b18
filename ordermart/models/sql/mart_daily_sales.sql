SELECT order_purchase_date, count(*) AS order_count, count(DISTINCT customer_unique_id) AS customer_count,
       sum(item_count)::BIGINT AS item_count,
       sum(total_payment_value)::DECIMAL(22, 2) AS total_revenue, avg(total_payment_value) AS average_order_value,
       sum(total_freight_value)::DECIMAL(22, 2) AS total_freight_value,
       avg(delivery_days) AS average_delivery_days, avg(average_review_score) AS average_review_score,
       count(*) FILTER (is_late_delivery) AS late_delivery_count
FROM fct_orders
WHERE order_status = 'delivered'
GROUP BY order_purchase_date
