SELECT *, count() AS occurrences
FROM (
    SELECT 'stg_order_reviews', 'order_review_key', order_review_key FROM stg_order_reviews
    UNION ALL SELECT 'stg_product_category_translation', 'product_category_name', product_category_name
              FROM stg_product_category_translation
    UNION ALL SELECT 'dim_products', 'product_id', product_id FROM dim_products
    UNION ALL SELECT 'fct_order_items', 'order_item_key', order_item_key FROM fct_order_items
) keyed (model, column_name, key_value)
GROUP BY ALL
HAVING count(key_value) > 1
