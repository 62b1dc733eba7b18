WITH sold AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id, order_id) = 1 AS stands_for_order
    FROM order_items JOIN delivered_orders USING (order_id)
)
SELECT seller_id, seller_state, count(order_id) AS item_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS product_count, ifnull(sum(price), 0)::DECIMAL(22, 2) AS product_revenue,
       count() FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_handover_count,
       count(DISTINCT order_id) FILTER (is_late_delivery) AS late_order_count,
       mean(score) FILTER (stands_for_order) AS average_review_score
FROM stg_sellers LEFT JOIN sold USING (seller_id)
GROUP BY ALL
