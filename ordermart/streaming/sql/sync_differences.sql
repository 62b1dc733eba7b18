WITH versions (table_name, is_new, key, content) AS (
    SELECT 'customers', false, [customer_id], to_json(t) FROM customers t
    UNION ALL SELECT 'customers', true, [customer_id], to_json(t) FROM synced_customers t
    UNION ALL SELECT 'products', false, [product_id], to_json(t) FROM products t
    UNION ALL SELECT 'products', true, [product_id], to_json(t) FROM synced_products t
    UNION ALL SELECT 'sellers', false, [seller_id], to_json(t) FROM sellers t
    UNION ALL SELECT 'sellers', true, [seller_id], to_json(t) FROM synced_sellers t
    UNION ALL SELECT 'shop_orders', false, [order_id], to_json(t) FROM shop_orders t
    UNION ALL SELECT 'shop_orders', true, [order_id], to_json(t) FROM synced_orders t
    UNION ALL SELECT 'order_items', false, [order_id, order_item_id::TEXT], to_json(t) FROM order_items t
    UNION ALL SELECT 'order_items', true, [order_id, order_item_id::TEXT], to_json(t) FROM synced_items t
    UNION ALL SELECT 'order_payments', false, [order_id, payment_sequential::TEXT], to_json(t) FROM order_payments t
    UNION ALL SELECT 'order_payments', true, [order_id, payment_sequential::TEXT], to_json(t) FROM synced_payments t
    UNION ALL SELECT 'order_reviews', false, [review_row_id::TEXT], to_json(t) FROM order_reviews t
    UNION ALL SELECT 'order_reviews', true, [review_row_id::TEXT], to_json(t) FROM synced_reviews t
),
keys AS (
    SELECT table_name, bool_or(NOT is_new) AS was_there, bool_or(is_new) AS is_there,
           count(DISTINCT content) > 1 AS differs
    FROM versions
    GROUP BY table_name, key
)
SELECT table_name, count() FILTER (was_there) AS rows_before, count() FILTER (is_there) AS rows_after,
       count() FILTER (NOT was_there) AS inserted, count() FILTER (NOT is_there) AS deleted,
       count() FILTER (differs) AS updated
FROM unnest(['customers', 'products', 'sellers', 'shop_orders', 'order_items', 'order_payments', 'order_reviews'])
     replicated (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY ALL
