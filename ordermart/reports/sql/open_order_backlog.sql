WITH live AS (
    SELECT order_purchase_timestamp::DATE AS bought, order_estimated_delivery_date::DATE AS due,
           ifnull(order_delivered_customer_date::DATE, 'infinity') AS arrived,
           ifnull(order_delivered_carrier_date::DATE, 'infinity') AS handed_over
    FROM stg_orders
    WHERE bought IS NOT NULL AND CASE order_status
        WHEN 'canceled' THEN false WHEN 'unavailable' THEN false WHEN 'delivered' THEN isfinite(arrived) ELSE true END
),
calendar AS (SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day FROM live)
SELECT day AS backlog_date, count(bought) AS open_orders, count() FILTER (due < day) AS overdue_orders,
       count() FILTER (handed_over > day) AS awaiting_carrier_orders
FROM calendar LEFT JOIN live ON bought <= day AND day < arrived
GROUP BY ALL
