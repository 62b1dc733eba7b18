SELECT product_id, product_category_name,
       row_number() OVER (category ORDER BY product_revenue DESC, product_id)::INT AS revenue_rank,
       item_count, product_revenue, product_revenue / nullif(sum(product_revenue) OVER category, 0) AS category_share
FROM (
    SELECT product_id, product_category_name, count() AS item_count,
           ifnull(sum(price), 0)::DECIMAL(22, 2) AS product_revenue
    FROM order_items JOIN stg_products USING (product_id) SEMI JOIN delivered_orders USING (order_id)
    GROUP BY ALL
)
WINDOW category AS (PARTITION BY product_category_name)
QUALIFY revenue_rank <= 10
