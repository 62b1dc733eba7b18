-- Freshly computed totals can't have drifted, which leaves the payments of unknown orders.
SELECT order_id, NULL::DECIMAL(22, 2) AS actual_total_payment_value,
       total_payment_value AS expected_total_payment_value
FROM int_order_payments_aggregated ANTI JOIN shop_orders USING (order_id)
