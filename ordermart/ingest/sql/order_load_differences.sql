WITH exported AS (
    SELECT load_number, fields[1] AS order_id, arg_max(fields, record_id) AS fields
    FROM parsed_records
    WHERE table_name = 'shop_orders' AND reason IS NULL AND fields[1] IS NOT NULL
    GROUP BY 1, 2
)
SELECT order_id,
       CASE WHEN was.fields IS NULL THEN 'insert' WHEN now.fields IS NULL THEN 'delete' ELSE 'update' END AS operation,
       now.fields[2] AS customer_id, now.fields[3] AS order_status,
       now.fields[4]::TIMESTAMP AS order_purchase_timestamp, now.fields[5]::TIMESTAMP AS order_approved_at,
       now.fields[6]::TIMESTAMP AS order_delivered_carrier_date,
       now.fields[7]::TIMESTAMP AS order_delivered_customer_date,
       now.fields[8]::TIMESTAMP AS order_estimated_delivery_date
FROM (FROM exported WHERE load_number = 1) was FULL JOIN (FROM exported WHERE load_number = 3) now USING (order_id)
WHERE was.fields IS DISTINCT FROM now.fields
