SELECT CASE WHEN total_order_count = 1 THEN '1' WHEN total_order_count < 5 THEN '2-4' ELSE '5+' END AS segment,
       count() AS customer_count, sum(lifetime_revenue)::DECIMAL(22, 2) AS total_lifetime_revenue,
       mean(lifetime_revenue) AS average_lifetime_revenue
FROM mart_customer_summary
WHERE customer_unique_id IS NOT NULL
GROUP BY ALL
