SELECT 'dim_customers' AS mart, customer_id AS row_key, to_json(t) AS fields FROM dim_customers t
UNION ALL SELECT 'dim_products', product_id, to_json(t) FROM dim_products t
UNION ALL SELECT 'dim_sellers', seller_id, to_json(t) FROM dim_sellers t
UNION ALL SELECT 'fct_orders', order_id, to_json(t) FROM fct_orders t
UNION ALL SELECT 'fct_order_items', order_item_key, to_json(t) FROM fct_order_items t
UNION ALL SELECT 'mart_daily_sales', order_purchase_date::VARCHAR, to_json(t) FROM mart_daily_sales t
UNION ALL SELECT 'mart_customer_summary', customer_unique_id, to_json(t) FROM mart_customer_summary t
UNION ALL SELECT 'mart_product_category_performance', product_category_name_english, to_json(t)
FROM mart_product_category_performance t
