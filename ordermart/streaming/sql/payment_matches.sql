WITH placed AS (SELECT DISTINCT change_id, order_id, changed_at FROM order_changes WHERE operation = 'insert'),
paid AS (
    SELECT DISTINCT change_id, payment_row.order_id, changed_at, payment_row.payment_value
    FROM detail_changes
    WHERE operation = 'insert' AND table_name = 'order_payments'
)
SELECT o.change_id, o.order_id, o.changed_at AS placed_at, count(p.change_id) AS payment_count,
       ifnull(sum(payment_value), 0)::DECIMAL(22, 2) AS paid_value, min(p.changed_at) AS first_paid_at,
       count(p.change_id) = 0 AS is_unpaid
FROM placed o
LEFT JOIN paid p ON p.order_id = o.order_id AND p.changed_at BETWEEN o.changed_at AND o.changed_at + INTERVAL 48 HOURS
GROUP BY ALL
