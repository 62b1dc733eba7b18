SELECT order_id, customer_id, customer_unique_id, customer_city, customer_state,
       order_status, order_purchase_timestamp, order_purchase_timestamp::DATE AS order_purchase_date,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       (order_delivered_customer_date::DATE - order_purchase_date)::INT AS delivery_days,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS delivery_delay_days,
       order_delivered_customer_date > ifnull(order_estimated_delivery_date, 'infinity') AS is_late_delivery,
       ifnull(item_count, 0) AS item_count,
       ifnull(distinct_product_count, 0) AS distinct_product_count,
       ifnull(distinct_seller_count, 0) AS distinct_seller_count,
       ifnull(total_product_value, 0) AS total_product_value,
       ifnull(total_freight_value, 0) AS total_freight_value,
       ifnull(total_order_item_value, 0) AS total_order_item_value,
       ifnull(payment_record_count, 0) AS payment_record_count,
       ifnull(payment_type_count, 0) AS payment_type_count,
       ifnull(max_payment_installments, 0) AS max_payment_installments,
       ifnull(total_payment_value, 0) AS total_payment_value,
       reviewed.* EXCLUDE (order_id)
FROM stg_orders o
LEFT JOIN stg_customers c USING (customer_id)
LEFT JOIN int_order_items_aggregated bought USING (order_id)
LEFT JOIN int_order_payments_aggregated paid USING (order_id)
LEFT JOIN int_order_reviews_aggregated reviewed USING (order_id)
