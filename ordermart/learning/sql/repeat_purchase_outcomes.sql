SELECT customer_unique_id, count() FILTER (order_purchase_timestamp < '2023-07-01') AS prior_order_count,
       bool_or(order_purchase_timestamp::DATE BETWEEN '2023-07-01' AND '2023-12-27') AS actual_repeat
FROM shop_orders JOIN customers USING (customer_id)
GROUP BY ALL
HAVING prior_order_count > 0
