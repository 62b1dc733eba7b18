SELECT level, IF(level LIKE 'state%', customer_state, NULL) AS customer_state,
       IF(level LIKE '%month', date_trunc('month', order_purchase_date)::DATE, NULL) AS month_start,
       count() AS order_count, count(DISTINCT customer_unique_id) AS customer_count,
       sum(paid)::DECIMAL(22, 2) AS total_revenue
FROM (SELECT *, unnest(['state_month', 'state', 'month', 'total']) AS level FROM delivered_orders)
GROUP BY 1, 2, 3
