WITH paid AS (
    SELECT order_id, (ifnull(sum(payment_value), 0) * 100)::HUGEINT AS paid_cents FROM order_payments GROUP BY order_id
), valued AS (
    SELECT *, greatest(((price + freight_value) * 100)::HUGEINT, 0) AS cents FROM order_items
), weighted AS (
    SELECT *, IF(sum(cents) OVER (PARTITION BY order_id) = 0, 1, cents) AS weight FROM valued
), shares AS (
    SELECT *, ifnull(paid_cents, 0) AS amount, sum(weight) OVER (PARTITION BY order_id) AS whole
    FROM weighted LEFT JOIN paid USING (order_id)
), rounded AS (
    SELECT *, abs(amount) * weight // whole AS share, abs(amount) * weight % whole AS remainder FROM shares
)
SELECT order_id, order_item_id, product_id, seller_id,
       ((sign(amount) * (share + (row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, order_item_id)
           <= abs(amount) - sum(share) OVER (PARTITION BY order_id))::INT))::BIGINT * 0.01)::DECIMAL(22, 2)
           AS allocated_value
FROM rounded
UNION ALL
SELECT order_id, NULL, NULL, NULL, (paid_cents::BIGINT * 0.01)::DECIMAL(22, 2)
FROM paid ANTI JOIN order_items USING (order_id)
