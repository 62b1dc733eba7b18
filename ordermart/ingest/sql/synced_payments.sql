SELECT * EXCLUDE (change_id, operation)
FROM (
    FROM order_payments
    UNION ALL BY NAME
    SELECT change_id, operation, payment_row.*
    FROM detail_changes
    WHERE table_name = 'order_payments' AND payment_row IS NOT NULL
)
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY change_id DESC NULLS LAST) = 1
    AND operation IS DISTINCT FROM 'delete'
