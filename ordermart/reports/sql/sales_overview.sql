SELECT ifnull(sum(paid), 0)::DECIMAL(22, 2) AS total_revenue, count() AS order_count,
       ifnull(sum(item_count), 0)::BIGINT AS items_sold, mean(paid) AS average_order_value,
       mean(delivery_days) AS average_delivery_days, mean(is_late_delivery::INT) AS late_delivery_share,
       mean(score) AS average_review_score
FROM delivered_orders
