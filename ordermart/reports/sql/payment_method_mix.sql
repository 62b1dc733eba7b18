SELECT date_trunc('month', order_purchase_date)::DATE AS month_start, payment_type, count() AS payment_count,
       count(DISTINCT order_id) AS order_count, ifnull(sum(payment_value), 0)::DECIMAL(22, 2) AS total_value,
       total_value / nullif(sum(total_value) OVER (PARTITION BY month_start), 0) AS value_share,
       mean(payment_installments) AS average_installments
FROM stg_order_payments JOIN delivered_orders USING (order_id)
WHERE order_purchase_date IS NOT NULL
GROUP BY 1, 2
