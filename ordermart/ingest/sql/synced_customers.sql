SELECT * EXCLUDE (change_id, operation)
FROM (
    FROM customers
    UNION ALL BY NAME
    SELECT change_id, operation, customer_row.*
    FROM detail_changes
    WHERE table_name = 'customers' AND customer_row IS NOT NULL
)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC NULLS LAST) = 1
    AND operation IS DISTINCT FROM 'delete'
