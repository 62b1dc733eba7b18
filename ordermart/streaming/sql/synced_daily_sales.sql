WITH shop_orders AS (FROM synced_orders), order_payments AS (FROM synced_payments)
SELECT order_purchase_date, order_count, total_revenue, late_delivery_count FROM {{mart_daily_sales}}
