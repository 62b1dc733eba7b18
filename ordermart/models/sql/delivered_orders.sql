SELECT *, total_payment_value AS paid, average_review_score AS score
FROM int_orders_enriched
WHERE order_status = 'delivered'
