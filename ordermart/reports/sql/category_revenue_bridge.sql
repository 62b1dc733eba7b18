WITH sold AS (
    SELECT product_id, product_category_name, date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
           count(*) AS units, sum(price) AS amount
    FROM order_items JOIN stg_orders USING (order_id) LEFT JOIN stg_products USING (product_id)
    WHERE order_status = 'delivered' AND price IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
), effects AS (
    SELECT ifnull(later.product_category_name, earlier.product_category_name) AS product_category_name,
           ifnull(later.month_start, (earlier.month_start + INTERVAL 1 MONTH)::DATE) AS month_start,
           ifnull(sum(earlier.amount), 0)::DECIMAL(22, 2) AS previous_revenue,
           (ifnull(sum(round((later.units - earlier.units) * (earlier.amount * 100)::BIGINT / earlier.units)), 0)::BIGINT
               * 0.01)::DECIMAL(22, 2) AS volume_effect,
           ifnull(sum(later.amount) FILTER (earlier.units IS NULL), 0)::DECIMAL(22, 2) AS gained_revenue,
           ifnull(sum(earlier.amount) FILTER (later.units IS NULL), 0)::DECIMAL(22, 2) AS lost_revenue,
           ifnull(sum(later.amount), 0)::DECIMAL(22, 2) AS revenue
    FROM sold later
    FULL JOIN sold earlier ON later.product_id IS NOT DISTINCT FROM earlier.product_id
        AND later.month_start = (earlier.month_start + INTERVAL 1 MONTH)::DATE
    GROUP BY 1, 2
)
SELECT product_category_name, month_start, previous_revenue, volume_effect,
       (revenue - previous_revenue - volume_effect - gained_revenue + lost_revenue)::DECIMAL(22, 2) AS price_effect,
       gained_revenue, lost_revenue, revenue
FROM effects
WHERE month_start > (SELECT min(month_start) FROM sold) AND month_start <= (SELECT max(month_start) FROM sold)
