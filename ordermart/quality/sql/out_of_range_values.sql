SELECT 'order_reviews' AS table_name, review_row_id::TEXT AS row_key, 'review_score' AS column_name,
       review_score::DECIMAL(12, 2) AS bad_value
FROM order_reviews WHERE review_score < 1 OR review_score > 5
UNION ALL SELECT 'order_items', order_id || '/' || order_item_id, 'price', price FROM order_items WHERE price < 0
UNION ALL SELECT 'order_items', order_id || '/' || order_item_id, 'freight_value', freight_value
FROM order_items WHERE freight_value < 0
UNION ALL SELECT 'order_payments', order_id || '/' || payment_sequential, 'payment_value', payment_value
FROM order_payments WHERE payment_value < 0
