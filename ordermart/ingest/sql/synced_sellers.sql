SELECT * EXCLUDE (change_id, operation)
FROM (
    FROM sellers
    UNION ALL BY NAME
    SELECT change_id, operation, seller_row.*
    FROM detail_changes
    WHERE table_name = 'sellers' AND seller_row IS NOT NULL
)
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY change_id DESC NULLS LAST) = 1
    AND operation IS DISTINCT FROM 'delete'
