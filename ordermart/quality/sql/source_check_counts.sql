WITH findings AS (
    SELECT check_name, row_key FROM orphan_rows
    UNION
    SELECT CASE table_name WHEN 'order_reviews' THEN 'invalid_review_scores'
                           WHEN 'order_items' THEN 'negative_item_prices'
                           ELSE 'negative_payment_values' END, row_key
    FROM out_of_range_values
)
SELECT check_name, count(row_key) AS failed_rows
FROM unnest(['orders_without_customer', 'items_without_order', 'items_without_product', 'items_without_seller',
             'payments_without_order', 'reviews_without_order', 'invalid_review_scores', 'negative_item_prices',
             'negative_payment_values']) checks (check_name)
LEFT JOIN findings USING (check_name)
GROUP BY ALL
