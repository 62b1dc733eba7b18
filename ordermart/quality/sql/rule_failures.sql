-- All 110 rules, evaluated on a count of every value in every column of every model.
WITH all_rows AS (
    SELECT 'stg_customers' AS model, * FROM stg_customers
    UNION ALL BY NAME SELECT 'stg_geolocation' AS model, * FROM stg_geolocation
    UNION ALL BY NAME SELECT 'stg_products' AS model, * FROM stg_products
    UNION ALL BY NAME SELECT 'stg_sellers' AS model, * FROM stg_sellers
    UNION ALL BY NAME SELECT 'stg_orders' AS model, * FROM stg_orders
    UNION ALL BY NAME SELECT 'stg_order_items' AS model, * FROM stg_order_items
    UNION ALL BY NAME SELECT 'stg_order_payments' AS model, * FROM stg_order_payments
    UNION ALL BY NAME SELECT 'stg_order_reviews' AS model, * FROM stg_order_reviews
    UNION ALL BY NAME SELECT 'stg_product_category_translation' AS model, * FROM stg_product_category_translation
    UNION ALL BY NAME SELECT 'int_products_enriched' AS model, * FROM int_products_enriched
    UNION ALL BY NAME SELECT 'int_order_items_enriched' AS model, * FROM int_order_items_enriched
    UNION ALL BY NAME SELECT 'int_order_items_aggregated' AS model, * FROM int_order_items_aggregated
    UNION ALL BY NAME SELECT 'int_order_payments_aggregated' AS model, * FROM int_order_payments_aggregated
    UNION ALL BY NAME SELECT 'int_order_reviews_aggregated' AS model, * FROM int_order_reviews_aggregated
    UNION ALL BY NAME SELECT 'int_orders_enriched' AS model, * FROM int_orders_enriched
    UNION ALL BY NAME SELECT 'dim_customers' AS model, * FROM dim_customers
    UNION ALL BY NAME SELECT 'dim_products' AS model, * FROM dim_products
    UNION ALL BY NAME SELECT 'dim_sellers' AS model, * FROM dim_sellers
    UNION ALL BY NAME SELECT 'fct_orders' AS model, * FROM fct_orders
    UNION ALL BY NAME SELECT 'fct_order_items' AS model, * FROM fct_order_items
    UNION ALL BY NAME SELECT 'mart_daily_sales' AS model, * FROM mart_daily_sales
    UNION ALL BY NAME SELECT 'mart_customer_summary' AS model, * FROM mart_customer_summary
    UNION ALL BY NAME SELECT 'mart_product_category_performance' AS model, * FROM mart_product_category_performance
),
cells AS MATERIALIZED (
    SELECT model, column_name, value, count() AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM all_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    GROUP BY ALL
),
expectations (model, key, filled) AS (VALUES
    ('stg_customers', ['customer_id'], ['customer_unique_id', 'customer_state']),
    ('stg_orders', ['order_id'], ['customer_id', 'order_status']),
    ('stg_order_items', ['order_item_key'],
        ['order_id', 'order_item_id', 'product_id', 'seller_id', 'price', 'freight_value']),
    ('stg_products', ['product_id'], []),
    ('stg_sellers', ['seller_id'], ['seller_state']),
    ('stg_order_payments', ['order_payment_key'],
        ['order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value']),
    ('stg_order_reviews', ['order_review_key'], ['review_id', 'order_id', 'review_score']),
    ('stg_product_category_translation', ['product_category_name'], ['product_category_name_english']),
    ('stg_geolocation', [], ['geolocation_zip_code_prefix', 'geolocation_latitude', 'geolocation_longitude',
        'geolocation_city', 'geolocation_state']),
    ('int_products_enriched', ['product_id'], ['product_category_name_english']),
    ('int_order_items_enriched', ['order_item_key'],
        ['order_id', 'customer_id', 'product_id', 'seller_id', 'total_item_value']),
    ('int_order_payments_aggregated', ['order_id'], ['total_payment_value']),
    ('int_order_items_aggregated', ['order_id'], ['total_order_item_value']),
    ('int_order_reviews_aggregated', ['order_id'], ['average_review_score']),
    ('int_orders_enriched', ['order_id'],
        ['customer_id', 'order_status', 'item_count', 'total_order_item_value', 'total_payment_value']),
    ('dim_customers', ['customer_id'], ['customer_unique_id', 'customer_state']),
    ('dim_products', ['product_id'], ['product_category_name_english']),
    ('dim_sellers', ['seller_id'], ['seller_state']),
    ('fct_orders', ['order_id'], ['customer_id', 'order_status', 'total_order_item_value', 'total_payment_value']),
    ('fct_order_items', ['order_item_key'], ['order_id', 'total_item_value']),
    ('mart_daily_sales', ['order_purchase_date'], ['total_revenue']),
    ('mart_product_category_performance', ['product_category_name_english'], ['total_product_revenue']),
    ('mart_customer_summary', ['customer_unique_id'], ['lifetime_revenue'])
),
links (model, column_name, parent) AS (VALUES
    ('stg_orders', 'customer_id', 'stg_customers'),
    ('stg_order_items', 'order_id', 'stg_orders'),
    ('stg_order_items', 'product_id', 'stg_products'),
    ('stg_order_items', 'seller_id', 'stg_sellers'),
    ('stg_order_payments', 'order_id', 'stg_orders'),
    ('stg_order_reviews', 'order_id', 'stg_orders'),
    ('fct_orders', 'customer_id', 'dim_customers'),
    ('fct_order_items', 'order_id', 'fct_orders'),
    ('fct_order_items', 'customer_id', 'dim_customers'),
    ('fct_order_items', 'product_id', 'dim_products'),
    ('fct_order_items', 'seller_id', 'dim_sellers')
)
SELECT model, column_name, 'not_null' AS rule, ifnull(sum(n) FILTER (value IS NULL), 0)::BIGINT AS failures
FROM (SELECT model, unnest(key || filled) AS column_name FROM expectations) LEFT JOIN cells USING (model, column_name)
GROUP BY ALL
UNION ALL
SELECT model, column_name, 'unique', count(value) FILTER (n > 1)
FROM (SELECT model, unnest(key) AS column_name FROM expectations) LEFT JOIN cells USING (model, column_name)
GROUP BY ALL
UNION ALL
SELECT l.model, l.column_name, 'relationships', ifnull(sum(child.n) FILTER (found.value IS NULL), 0)::BIGINT
FROM links l
LEFT JOIN cells child ON child.model = l.model AND child.column_name = l.column_name AND child.value IS NOT NULL
LEFT JOIN cells found ON found.model = l.parent AND found.column_name = l.column_name AND found.value = child.value
GROUP BY ALL
UNION ALL
SELECT model, column_name, 'accepted_values', count(bad_value)
FROM (VALUES ('stg_orders', 'order_status'), ('stg_order_reviews', 'review_score')) listed (model, column_name)
LEFT JOIN unaccepted_values USING (model, column_name)
GROUP BY ALL
UNION ALL
SELECT 'fct_orders', 'total_payment_value', 'reconciles', count() FROM unreconciled_orders
