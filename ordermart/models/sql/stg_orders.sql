SELECT * REPLACE (lower(trim(order_status, ' ')) AS order_status) FROM shop_orders
