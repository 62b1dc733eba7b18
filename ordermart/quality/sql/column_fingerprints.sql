WITH all_rows (table_name, cells) AS (
    SELECT 'customers', to_json(t) FROM customers t
    UNION ALL SELECT 'geolocation', to_json(t) FROM geolocation t
    UNION ALL SELECT 'products', to_json(t) FROM products t
    UNION ALL SELECT 'sellers', to_json(t) FROM sellers t
    UNION ALL SELECT 'shop_orders', to_json(t) FROM shop_orders t
    UNION ALL SELECT 'order_items', to_json(t) FROM order_items t
    UNION ALL SELECT 'order_payments', to_json(t) FROM order_payments t
    UNION ALL SELECT 'order_reviews', to_json(t) FROM order_reviews t
    UNION ALL SELECT 'product_category_translation', to_json(t) FROM product_category_translation t
),
all_values AS (SELECT table_name, unnest(map_entries(cells::MAP(TEXT, TEXT)), recursive := true) FROM all_rows)
SELECT c.table_name, column_name, count(key) AS row_count, count(key) - count(value) AS null_count,
       count(DISTINCT IF(data_type = 'DOUBLE' AND value = '-0.0', '0.0', value)) AS distinct_count,
       sum(ifnull(length(value), 0)) FILTER (data_type = 'VARCHAR')::BIGINT AS total_characters
FROM duckdb_columns() c LEFT JOIN all_values v ON v.table_name = c.table_name AND key = column_name
WHERE NOT internal AND c.table_name IN ('customers', 'geolocation', 'products', 'sellers', 'shop_orders',
    'order_items', 'order_payments', 'order_reviews', 'product_category_translation')
GROUP BY ALL
