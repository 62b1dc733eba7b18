SELECT order_id, order_status,
       ifnull(sum(billed), 0)::DECIMAL(22, 2) AS billed_value, ifnull(sum(paid), 0)::DECIMAL(22, 2) AS paid_value,
       (paid_value - billed_value)::DECIMAL(22, 2) AS difference,
       CASE WHEN count(order_item_id) = 0 THEN 'no_items' WHEN count(payment_sequential) = 0 THEN 'no_payments'
            WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM stg_orders
LEFT JOIN (
    SELECT order_id, order_item_id, price + freight_value AS billed FROM order_items
    UNION ALL BY NAME SELECT order_id, payment_sequential, payment_value AS paid FROM order_payments
) USING (order_id)
GROUP BY 1, 2
HAVING abs(difference) > 0.01
