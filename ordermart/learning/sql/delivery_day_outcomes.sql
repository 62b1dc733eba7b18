SELECT order_id, delivery_days AS actual_days FROM fct_orders WHERE order_purchase_date >= '2023-07-01'
