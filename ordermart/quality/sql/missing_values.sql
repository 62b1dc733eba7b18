WITH needed (table_name, row_key, cells) AS (
    SELECT 'customers', customer_id, to_json(struct_pack(customer_state)) FROM customers
    UNION ALL SELECT 'sellers', seller_id, to_json(struct_pack(seller_state)) FROM sellers
    UNION ALL SELECT 'shop_orders', order_id, to_json(struct_pack(order_status)) FROM shop_orders
    UNION ALL SELECT 'geolocation', geolocation_id::TEXT, to_json(g) FROM geolocation g
    UNION ALL SELECT 'order_items', order_id || '/' || order_item_id,
                     to_json(struct_pack(product_id, seller_id, price, freight_value)) FROM order_items
    UNION ALL SELECT 'order_payments', order_id || '/' || payment_sequential,
                     to_json(struct_pack(payment_type, payment_installments, payment_value)) FROM order_payments
    UNION ALL SELECT 'order_reviews', review_row_id::TEXT,
                     to_json(struct_pack(review_id, order_id, review_score)) FROM order_reviews
    UNION ALL SELECT 'product_category_translation', product_category_name,
                     to_json(struct_pack(product_category_name_english)) FROM product_category_translation
)
SELECT table_name, row_key,
       array_to_string([name FOR name IN json_keys(cells) IF json_type(cells, name) = 'NULL'], ',') AS null_columns
FROM needed
WHERE null_columns != ''
