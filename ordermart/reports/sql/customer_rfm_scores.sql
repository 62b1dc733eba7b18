SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count() OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count() OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count() OVER ())::INT AS monetary_score
FROM (
    SELECT customer_unique_id, (max(max(order_purchase_date)) OVER () - max(order_purchase_date))::INT AS recency_days,
           count() AS frequency, sum(paid)::DECIMAL(22, 2) AS monetary
    FROM delivered_orders
    WHERE customer_unique_id IS NOT NULL AND order_purchase_date IS NOT NULL
    GROUP BY customer_unique_id
)
