SELECT customer_unique_id, row_number() OVER (ORDER BY lifetime_revenue DESC, customer_unique_id)::INT AS revenue_rank,
       lifetime_revenue, total_order_count, delivered_order_count, first_order_date, latest_order_date
FROM mart_customer_summary
WHERE customer_unique_id IS NOT NULL
QUALIFY revenue_rank <= 100
