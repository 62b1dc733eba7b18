SELECT month_start AS cohort_month, date_diff('month', month_start, order_purchase_date)::INT AS months_since,
       new_customers AS cohort_size, count(DISTINCT customer_unique_id) AS active_customers,
       active_customers / cohort_size AS retention,
       ifnull(sum(total_payment_value) FILTER (order_status = 'delivered'), 0)::DECIMAL(22, 2) AS revenue
FROM fct_orders
JOIN mart_customer_summary USING (customer_unique_id)
JOIN customer_acquisition ON month_start = date_trunc('month', first_order_date)
WHERE order_purchase_date IS NOT NULL
GROUP BY 1, 2, 3
