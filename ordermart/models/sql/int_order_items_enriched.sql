SELECT order_item_key, order_id, order_item_id, customer_id, customer_unique_id, customer_city, customer_state,
       product_id, product_category_name, product_category_name_english, seller_id, seller_city, seller_state,
       o.* EXCLUDE (order_id, customer_id),
       shipping_limit_date, price, freight_value, price + freight_value AS total_item_value
FROM stg_order_items
LEFT JOIN int_products_enriched USING (product_id)
LEFT JOIN stg_sellers USING (seller_id)
LEFT JOIN stg_orders o USING (order_id)
LEFT JOIN stg_customers c USING (customer_id)
