SELECT *, count() AS row_count
FROM (
    SELECT 'fct_orders', 'customer_id', customer_id FROM shop_orders ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'fct_order_items', 'order_id', order_id FROM fct_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'fct_order_items', 'customer_id', customer_id
              FROM fct_order_items ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'fct_order_items', 'product_id', product_id
              FROM fct_order_items ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'fct_order_items', 'seller_id', seller_id FROM fct_order_items ANTI JOIN sellers USING (seller_id)
) found (model, column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
