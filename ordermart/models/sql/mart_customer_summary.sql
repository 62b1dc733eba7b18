SELECT customer_unique_id,
       min(order_purchase_date) AS first_order_date, max(order_purchase_date) AS latest_order_date,
       count(*) AS total_order_count, count(*) FILTER (order_status = 'delivered') AS delivered_order_count,
       coalesce(sum(total_payment_value) FILTER (order_status = 'delivered'), 0)::DECIMAL(22, 2) AS lifetime_revenue,
       avg(total_payment_value) FILTER (order_status = 'delivered') AS average_delivered_order_value,
       avg(average_review_score) AS average_review_score, count(*) FILTER (is_late_delivery) AS late_delivery_count
FROM fct_orders
GROUP BY customer_unique_id
