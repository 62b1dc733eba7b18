SELECT format('{}-{}', order_id, payment_sequential) AS order_payment_key,
       * REPLACE (lower(trim(payment_type, ' ')) AS payment_type)
FROM order_payments
