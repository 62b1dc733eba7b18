SELECT changed_at::DATE AS sales_date, product_category_name, count() AS item_count,
       ifnull(sum(item_row.price), 0)::DECIMAL(22, 2) AS total_price,
       ifnull(sum(item_row.freight_value), 0)::DECIMAL(22, 2) AS total_freight
FROM (SELECT DISTINCT ON (change_id) * FROM detail_changes) LEFT JOIN stg_products ON product_id = item_row.product_id
WHERE table_name = 'order_items' AND operation = 'insert' AND item_row IS NOT NULL
GROUP BY ALL
