SELECT * EXCLUDE (change_id, operation)
FROM (
    FROM products
    UNION ALL BY NAME
    SELECT change_id, operation, product_row.*
    FROM detail_changes
    WHERE table_name = 'products' AND product_row IS NOT NULL
)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_id DESC NULLS LAST) = 1
    AND operation IS DISTINCT FROM 'delete'
