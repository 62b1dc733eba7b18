SELECT CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 'on_time'
            WHEN delivery_delay_days >= 8 THEN 'late_8_plus' WHEN delivery_delay_days >= 4 THEN 'late_4_7'
            WHEN delivery_delay_days >= 1 THEN 'late_1_3' WHEN delivery_delay_days = 0 THEN 'late_same_day'
            ELSE 'unknown' END AS delay_band,
       count() AS order_count, count(score) AS scored_order_count, mean(score) AS average_review_score,
       mean((score <= 2)::INT) AS low_score_share
FROM delivered_orders
GROUP BY ALL
