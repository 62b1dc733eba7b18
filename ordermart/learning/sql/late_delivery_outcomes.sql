SELECT order_id, order_delivered_customer_date > order_estimated_delivery_date AS actual_late
FROM shop_orders
WHERE order_purchase_timestamp >= '2023-07-01'
