WITH held AS MATERIALIZED (SELECT table_name || ':' || row_key FROM quarantined_rows),
from_kept_rows AS (
    WITH customers AS (FROM customers WHERE 'customers:' || customer_id NOT IN (FROM held)),
    geolocation AS (FROM geolocation WHERE 'geolocation:' || geolocation_id NOT IN (FROM held)),
    products AS (FROM products WHERE 'products:' || product_id NOT IN (FROM held)),
    sellers AS (FROM sellers WHERE 'sellers:' || seller_id NOT IN (FROM held)),
    shop_orders AS (FROM shop_orders WHERE 'shop_orders:' || order_id NOT IN (FROM held)),
    order_items AS (FROM order_items WHERE 'order_items:' || order_id || '/' || order_item_id NOT IN (FROM held)),
    order_payments AS (
        FROM order_payments WHERE 'order_payments:' || order_id || '/' || payment_sequential NOT IN (FROM held)
    ),
    order_reviews AS (FROM order_reviews WHERE 'order_reviews:' || review_row_id NOT IN (FROM held)),
    product_category_translation AS (
        FROM product_category_translation
        WHERE 'product_category_translation:' || product_category_name NOT IN (FROM held)
    )
    SELECT * FROM {{build_outcome}}
),
attempts AS (SELECT 1 AS attempt, * FROM from_kept_rows UNION ALL SELECT 2, * FROM {{build_outcome}})
SELECT attempt, model AS mart, row_count AS built_rows,
       sum(failed_rule_count) OVER (PARTITION BY attempt)::BIGINT AS failed_rule_count, published,
       last(IF(published, row_count, NULL) IGNORE NULLS) OVER (PARTITION BY model ORDER BY attempt) AS visible_rows
FROM attempts
QUALIFY model[:3] NOT IN ('stg', 'int')
