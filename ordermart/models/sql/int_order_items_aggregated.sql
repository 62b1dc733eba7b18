SELECT order_id, count(*) AS item_count,
       count(DISTINCT product_id) AS distinct_product_count, count(DISTINCT seller_id) AS distinct_seller_count,
       sum(price)::DECIMAL(22, 2) AS total_product_value,
       sum(freight_value)::DECIMAL(22, 2) AS total_freight_value,
       sum(price + freight_value)::DECIMAL(22, 2) AS total_order_item_value
FROM order_items LEFT JOIN int_products_enriched USING (product_id)
GROUP BY order_id
