WITH states AS (
    SELECT order_id, change_id, changed_at, operation IS NOT DISTINCT FROM 'delete' AS is_absent,
           IF(is_absent, NULL, lower(trim(order_status, ' '))) AS status
    FROM (FROM shop_orders UNION BY NAME FROM order_changes)
),
starts AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
    QUALIFY is_absent IS DISTINCT FROM lag(is_absent) OVER history OR status IS DISTINCT FROM lag(status) OVER history
)
SELECT order_id, count() FILTER (NOT is_absent) OVER history::INT AS period_number, status AS order_status,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to,
       lead(change_id) OVER history IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
QUALIFY NOT is_absent
