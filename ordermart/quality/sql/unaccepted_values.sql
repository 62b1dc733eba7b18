SELECT *, count() AS row_count
FROM (
    SELECT 'stg_orders', 'order_status', order_status FROM stg_orders
    WHERE order_status NOT IN
        ('approved', 'canceled', 'created', 'delivered', 'invoiced', 'processing', 'shipped', 'unavailable')
    UNION ALL
    SELECT 'stg_order_reviews', 'review_score', review_score::TEXT FROM order_reviews
    WHERE review_score NOT IN (1, 2, 3, 4, 5)
) found (model, column_name, bad_value)
GROUP BY ALL
