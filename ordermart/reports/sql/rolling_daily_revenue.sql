WITH calendar AS (
    SELECT unnest(generate_series(min(order_purchase_date), max(order_purchase_date), INTERVAL 1 DAY))::DATE AS day
    FROM mart_daily_sales
)
SELECT day AS sales_date, ifnull(total_revenue, 0) AS revenue,
       mean(revenue) OVER (ORDER BY day ROWS 6 PRECEDING) AS mean_7_days,
       mean(revenue) OVER (ORDER BY day ROWS 27 PRECEDING) AS mean_28_days,
       sum(revenue) OVER (PARTITION BY year(day) ORDER BY day)::DECIMAL(22, 2) AS year_to_date_revenue
FROM calendar LEFT JOIN mart_daily_sales ON order_purchase_date = day
