WITH syncs AS (
    SELECT synced_at AS sync FROM order_changes
    UNION SELECT synced_at FROM detail_changes
    UNION SELECT '-infinity'::TIMESTAMP
), order_versions AS (
    SELECT *, min(synced_at) OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS replaced_at
    FROM (FROM shop_orders UNION ALL BY NAME FROM order_changes)
), payment_versions AS (
    SELECT *, min(synced_at) OVER (PARTITION BY order_id, payment_sequential ORDER BY change_id DESC NULLS LAST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS replaced_at
    FROM (
        FROM order_payments
        UNION ALL BY NAME
        SELECT change_id, synced_at, operation, payment_row.* FROM detail_changes WHERE table_name = 'order_payments'
    )
    WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
), figures AS (
    SELECT order_purchase_timestamp::DATE AS sold_on, sync, count(DISTINCT o.order_id) AS orders,
           sum(payment_value) AS revenue
    FROM syncs
    JOIN order_versions o ON sync >= ifnull(o.synced_at, '-infinity') AND sync < ifnull(o.replaced_at, 'infinity')
    LEFT JOIN payment_versions p ON p.order_id = o.order_id AND p.operation IS DISTINCT FROM 'delete'
        AND sync >= ifnull(p.synced_at, '-infinity') AND sync < ifnull(p.replaced_at, 'infinity')
    WHERE o.operation IS DISTINCT FROM 'delete' AND lower(trim(order_status, ' ')) = 'delivered'
    GROUP BY ALL
), every_sync AS (
    SELECT dates.sold_on AS order_purchase_date, syncs.sync AS synced_at, ifnull(figures.orders, 0) AS order_count,
           ifnull(revenue, 0)::DECIMAL(22, 2) AS total_revenue
    FROM (SELECT DISTINCT sold_on FROM figures) dates CROSS JOIN syncs
    LEFT JOIN figures ON figures.sold_on IS NOT DISTINCT FROM dates.sold_on AND figures.sync = syncs.sync
)
SELECT *, order_count - lag(order_count) OVER history AS order_count_change,
       (total_revenue - lag(total_revenue) OVER history)::DECIMAL(22, 2) AS revenue_change
FROM every_sync
WINDOW history AS (PARTITION BY order_purchase_date ORDER BY synced_at)
QUALIFY order_count_change != 0 OR revenue_change != 0
