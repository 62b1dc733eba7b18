SELECT DISTINCT change_id, item_row.order_id, item_row.order_item_id,
       p.product_id IS NULL AS without_product, s.seller_id IS NULL AS without_seller,
       ifnull(least(item_row.price, item_row.freight_value) < 0, false) AS negative_amount
FROM detail_changes
LEFT JOIN products p ON p.product_id = item_row.product_id
LEFT JOIN sellers s ON s.seller_id = item_row.seller_id
WHERE table_name = 'order_items' AND operation != 'delete' AND (without_product OR without_seller OR negative_amount)
