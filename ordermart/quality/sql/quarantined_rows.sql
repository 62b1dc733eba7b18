WITH staged_keys (table_name, row_key, key) AS (
    SELECT 'order_items', order_id || '/' || order_item_id, order_item_key FROM stg_order_items
    UNION ALL SELECT 'order_payments', order_id || '/' || payment_sequential, order_payment_key FROM stg_order_payments
    UNION ALL SELECT 'order_reviews', review_row_id::TEXT, review_id || '-' || order_id FROM order_reviews
    UNION ALL SELECT 'product_category_translation', product_category_name, lower(trim(product_category_name, ' '))
              FROM product_category_translation
),
own_faults (table_name, row_key, rank) AS MATERIALIZED (
    SELECT table_name, row_key, 1 FROM missing_values
    UNION ALL SELECT 'shop_orders', order_id, 1 FROM shop_orders WHERE order_purchase_timestamp IS NULL
    UNION ALL SELECT table_name, row_key, 2 FROM out_of_range_values
    UNION ALL SELECT 'shop_orders', order_id, 2 FROM stg_orders
              WHERE order_status IN (SELECT bad_value FROM unaccepted_values WHERE model = 'stg_orders')
    UNION ALL SELECT table_name, row_key, 3 FROM staged_keys QUALIFY count(key) OVER (PARTITION BY table_name, key) > 1
),
sound (table_name, row_key) AS MATERIALIZED (
    SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'sellers', seller_id FROM sellers
    UNION ALL SELECT 'shop_orders', order_id FROM shop_orders
    EXCEPT SELECT table_name, row_key FROM own_faults
),
children (table_name, row_key, order_id) AS (
    SELECT 'shop_orders', order_id, order_id FROM shop_orders
    UNION ALL SELECT 'order_items', order_id || '/' || order_item_id, order_id FROM order_items
    UNION ALL SELECT 'order_payments', order_id || '/' || payment_sequential, order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', review_row_id::TEXT, order_id FROM order_reviews
),
ancestors (table_name, row_key, ancestor_table, ancestor_key) AS (
    SELECT table_name, row_key, 'shop_orders', order_id FROM children
    UNION ALL SELECT table_name, row_key, 'customers', customer_id FROM children JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_items', order_id || '/' || order_item_id, 'products', product_id FROM order_items
    UNION ALL SELECT 'order_items', order_id || '/' || order_item_id, 'sellers', seller_id FROM order_items
)
SELECT table_name, row_key, ['null_value', 'bad_value', 'repeated_key', 'orphan'][min(rank)] AS reason
FROM (
    FROM own_faults
    UNION ALL
    SELECT table_name, row_key, 4
    FROM ancestors ANTI JOIN sound s ON s.table_name = ancestor_table AND s.row_key = ancestor_key
)
GROUP BY table_name, row_key
