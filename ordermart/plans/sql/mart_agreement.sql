WITH totals (measure, mart, fact_total, mart_total) AS (VALUES
    ('delivered_revenue', 'mart_daily_sales',
        (SELECT sum(paid) FROM delivered_orders), (SELECT sum(total_revenue) FROM mart_daily_sales)),
    ('delivered_orders', 'mart_daily_sales',
        (SELECT count() FROM delivered_orders), (SELECT sum(order_count)::BIGINT FROM mart_daily_sales)),
    ('delivered_items', 'mart_daily_sales',
        (SELECT sum(item_count)::BIGINT FROM delivered_orders), (SELECT sum(item_count)::BIGINT FROM mart_daily_sales)),
    ('delivered_revenue', 'mart_customer_summary',
        (SELECT sum(paid) FROM delivered_orders), (SELECT sum(lifetime_revenue) FROM mart_customer_summary)),
    ('delivered_orders', 'mart_customer_summary',
        (SELECT count() FROM delivered_orders), (SELECT sum(delivered_order_count)::BIGINT FROM mart_customer_summary)),
    ('delivered_items', 'mart_product_category_performance',
        (SELECT sum(item_count)::BIGINT FROM delivered_orders),
        (SELECT sum(item_count)::BIGINT FROM mart_product_category_performance)),
    ('delivered_product_value', 'mart_product_category_performance',
        (SELECT sum(total_product_value) FROM delivered_orders),
        (SELECT sum(total_product_revenue) FROM mart_product_category_performance))
)
SELECT measure, mart, ifnull(COLUMNS('_total'), 0)::DECIMAL(22, 2),
       ifnull(fact_total, 0) = ifnull(mart_total, 0) AS agrees
FROM totals
