SELECT count() AS customer_count, count() FILTER (len(dates) > 1) AS repeat_customer_count,
       mean((len(dates) > 1)::INT) AS repeat_share, mean(dates[2] - dates[1]) AS average_days_to_second_order
FROM (
    SELECT list(order_purchase_timestamp::DATE ORDER BY order_purchase_timestamp NULLS LAST) AS dates
    FROM shop_orders JOIN customers USING (customer_id)
    GROUP BY customer_unique_id
)
