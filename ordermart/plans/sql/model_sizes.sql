WITH sizes (model, row_count, total) AS (
    SELECT 'stg_customers', count(), NULL FROM stg_customers
    UNION ALL SELECT 'stg_geolocation', count(), NULL FROM stg_geolocation
    UNION ALL SELECT 'stg_products', count(), NULL FROM stg_products
    UNION ALL SELECT 'stg_sellers', count(), NULL FROM stg_sellers
    UNION ALL SELECT 'stg_orders', count(), NULL FROM stg_orders
    UNION ALL SELECT 'stg_order_items', count(), NULL FROM stg_order_items
    UNION ALL SELECT 'stg_order_payments', count(), NULL FROM stg_order_payments
    UNION ALL SELECT 'stg_order_reviews', count(), NULL FROM stg_order_reviews
    UNION ALL SELECT 'stg_product_category_translation', count(), NULL FROM stg_product_category_translation
    UNION ALL SELECT 'int_products_enriched', count(), NULL FROM int_products_enriched
    UNION ALL SELECT 'int_order_items_enriched', count(), NULL FROM int_order_items_enriched
    UNION ALL SELECT 'int_order_items_aggregated', count(), NULL FROM int_order_items_aggregated
    UNION ALL SELECT 'int_order_payments_aggregated', count(), NULL FROM int_order_payments_aggregated
    UNION ALL SELECT 'int_order_reviews_aggregated', count(), NULL FROM int_order_reviews_aggregated
    UNION ALL SELECT 'int_orders_enriched', count(), NULL FROM int_orders_enriched
    UNION ALL SELECT 'dim_customers', count(), NULL FROM dim_customers
    UNION ALL SELECT 'dim_products', count(), NULL FROM dim_products
    UNION ALL SELECT 'dim_sellers', count(), NULL FROM dim_sellers
    UNION ALL SELECT 'fct_orders', count(), sum(total_payment_value) FROM fct_orders
    UNION ALL SELECT 'fct_order_items', count(), sum(total_item_value) FROM fct_order_items
    UNION ALL SELECT 'mart_daily_sales', count(), sum(total_revenue) FROM mart_daily_sales
    UNION ALL SELECT 'mart_customer_summary', count(), sum(lifetime_revenue) FROM mart_customer_summary
    UNION ALL SELECT 'mart_product_category_performance', count(), sum(total_product_revenue)
              FROM mart_product_category_performance
)
SELECT model, CASE model[:3] WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'marts' END AS layer,
       row_count, total::DECIMAL(22, 2) AS control_total
FROM sizes
