SELECT 'orders_without_customer' AS check_name, order_id AS row_key, customer_id AS missing_id
FROM shop_orders ANTI JOIN customers USING (customer_id)
UNION ALL SELECT 'items_without_order', order_id || '/' || order_item_id, order_id
FROM order_items ANTI JOIN shop_orders USING (order_id)
UNION ALL SELECT 'items_without_product', order_id || '/' || order_item_id, product_id
FROM order_items ANTI JOIN products USING (product_id)
UNION ALL SELECT 'items_without_seller', order_id || '/' || order_item_id, seller_id
FROM order_items ANTI JOIN sellers USING (seller_id)
UNION ALL SELECT 'payments_without_order', order_id || '/' || payment_sequential, order_id
FROM order_payments ANTI JOIN shop_orders USING (order_id)
UNION ALL SELECT 'reviews_without_order', review_row_id::TEXT, order_id
FROM order_reviews ANTI JOIN shop_orders USING (order_id)
