WITH periods AS (
    SELECT grain, date_trunc(grain, order_purchase_date)::DATE AS period_start,
           sum(paid)::DECIMAL(22, 2) AS total_revenue, count() AS order_count, sum(item_count)::BIGINT AS item_count
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM delivered_orders)
    WHERE order_purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT p.*, (p.total_revenue - earlier.total_revenue) / earlier.total_revenue AS revenue_growth
FROM periods p
LEFT JOIN periods earlier ON earlier.grain = p.grain AND earlier.total_revenue > 0
    AND earlier.period_start + ('1 ' || earlier.grain)::INTERVAL = p.period_start
