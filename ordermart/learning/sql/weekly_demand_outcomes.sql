WITH sold AS (
    SELECT product_category_name, date_trunc('week', order_purchase_timestamp)::DATE AS week_start, count() AS units
    FROM order_items JOIN shop_orders USING (order_id) JOIN stg_products USING (product_id)
    WHERE product_category_name IS NOT NULL
    GROUP BY ALL
)
SELECT product_category_name, week_start, ifnull(units, 0) AS actual_items
FROM (
    SELECT DISTINCT product_category_name, DATE '2023-09-04' + 7 * unnest(range(8))::INT AS week_start
    FROM sold
    WHERE sold.week_start < '2023-09-04'
)
LEFT JOIN sold USING (product_category_name, week_start)
