WITH milestones AS (
    SELECT order_id, order_status, unnest([1, 2, 3, 4]) AS step,
           unnest(['purchase', 'approval', 'handover', 'delivery']) AS milestone,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date]) AS reached
    FROM stg_orders
)
SELECT order_id, a.order_status, b.milestone || '_before_' || a.milestone AS fault
FROM milestones a JOIN milestones b USING (order_id)
WHERE a.step < b.step AND a.reached > b.reached
UNION ALL SELECT order_id, order_status, 'estimate_before_purchase'
FROM stg_orders WHERE order_estimated_delivery_date::DATE < order_purchase_timestamp::DATE
UNION ALL SELECT order_id, order_status, 'delivered_without_time'
FROM stg_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT order_id, order_status, 'arrived_with_other_status'
FROM stg_orders WHERE order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL
