WITH RECURSIVE reads (model, inputs) AS (VALUES
    ('int_products_enriched', ['stg_products', 'stg_product_category_translation']),
    ('int_order_items_enriched',
        ['int_products_enriched', 'stg_order_items', 'stg_orders', 'stg_customers', 'stg_sellers']),
    ('int_order_items_aggregated', ['int_order_items_enriched']),
    ('int_order_payments_aggregated', ['stg_order_payments']),
    ('int_order_reviews_aggregated', ['stg_order_reviews']),
    ('int_orders_enriched', ['stg_orders', 'stg_customers',
        'int_order_items_aggregated', 'int_order_payments_aggregated', 'int_order_reviews_aggregated']),
    ('dim_customers', ['stg_customers']),
    ('dim_sellers', ['stg_sellers']),
    ('dim_products', ['int_products_enriched']),
    ('fct_orders', ['int_orders_enriched']),
    ('fct_order_items', ['int_order_items_enriched']),
    ('mart_daily_sales', ['fct_orders']),
    ('mart_customer_summary', ['fct_orders']),
    ('mart_product_category_performance', ['fct_order_items', 'dim_products'])
),
tested AS MATERIALIZED (
    SELECT model, count() AS rule_count, count() FILTER (failures > 0) AS failed_rule_count
    FROM rule_failures
    GROUP BY ALL
),
blocked (model) AS (
    SELECT r.model FROM reads r JOIN tested t ON list_contains(r.inputs, t.model) WHERE failed_rule_count > 0
    UNION
    SELECT r.model FROM reads r JOIN blocked b ON list_contains(r.inputs, b.model)
)
SELECT *, CASE WHEN model IN (FROM blocked) THEN 'blocked' WHEN failed_rule_count > 0 THEN 'failed' ELSE 'passed' END
          AS status
FROM tested
