SELECT order_id, count() AS payment_record_count,
       count(DISTINCT lower(trim(payment_type, ' '))) AS payment_type_count,
       max(payment_installments) AS max_payment_installments,
       sum(payment_value)::DECIMAL(22, 2) AS total_payment_value
FROM order_payments
GROUP BY ALL
