SELECT month_start, stage, count() AS order_count, mean(hours) AS average_hours, max(hours) AS longest_hours
FROM (
    SELECT date_trunc('month', order_purchase_date)::DATE AS month_start,
           floor(epoch(order_approved_at - order_purchase_timestamp)) / 3600 AS approval,
           floor(epoch(order_delivered_carrier_date - order_approved_at)) / 3600 AS handling,
           floor(epoch(order_delivered_customer_date - order_delivered_carrier_date)) / 3600 AS transit
    FROM delivered_orders
    WHERE month_start IS NOT NULL
)
UNPIVOT (hours FOR stage IN (approval, handling, transit))
WHERE hours >= 0
GROUP BY ALL
