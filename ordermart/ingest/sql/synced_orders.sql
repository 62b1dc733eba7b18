SELECT * EXCLUDE (change_id, changed_at, synced_at, operation)
FROM (FROM shop_orders UNION ALL BY NAME FROM order_changes)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1
    AND operation IS DISTINCT FROM 'delete'
