WITH customers AS (FROM synced_customers), shop_orders AS (FROM synced_orders),
     order_payments AS (FROM synced_payments), order_reviews AS (FROM synced_reviews)
SELECT * FROM {{mart_customer_summary}}
