SELECT date_trunc('month', first_order_date)::DATE AS month_start, count() AS new_customers,
       sum(count()) OVER (ORDER BY month_start)::BIGINT AS cumulative_customers
FROM mart_customer_summary
WHERE customer_unique_id IS NOT NULL AND first_order_date IS NOT NULL
GROUP BY month_start
