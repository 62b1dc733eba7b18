SELECT * EXCLUDE (change_id, operation)
FROM (
    FROM order_items
    UNION ALL BY NAME
    SELECT change_id, operation, item_row.*
    FROM detail_changes
    WHERE table_name = 'order_items' AND item_row IS NOT NULL
)
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY change_id DESC NULLS LAST) = 1
    AND operation IS DISTINCT FROM 'delete'
