WITH arrivals AS (
    SELECT 'order_changes' AS log_name, 'shop_orders' AS table_name, change_id, changed_at, synced_at, operation
    FROM order_changes
    UNION ALL SELECT 'detail_changes', table_name, change_id, changed_at, synced_at, operation FROM detail_changes
),
changes AS (
    SELECT *, floor((epoch_us(synced_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS lag, count() AS copies
    FROM arrivals
    GROUP BY ALL
)
SELECT log_name, table_name, synced_at, count() AS change_count, sum(copies - 1)::BIGINT AS repeated_count,
       count() FILTER (operation = 'delete') AS delete_count, count() FILTER (lag > 21600) AS late_count,
       max(lag) AS max_lag_seconds, max(changed_at) AS newest_changed_at
FROM changes
GROUP BY ALL
