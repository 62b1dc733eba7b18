SELECT product_category_name_english, count(*) AS item_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
       count(DISTINCT seller_id) AS seller_count,
       sum(price)::DECIMAL(22, 2) AS total_product_revenue,
       sum(freight_value)::DECIMAL(22, 2) AS total_freight_value,
       sum(price + freight_value)::DECIMAL(22, 2) AS total_item_value,
       avg(price) AS average_item_price
FROM fct_order_items LEFT JOIN dim_products USING (product_id)
WHERE order_status = 'delivered'
GROUP BY product_category_name_english
