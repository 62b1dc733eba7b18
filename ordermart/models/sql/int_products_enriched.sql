SELECT product_id, product_category_name,
       ifnull(t.product_category_name_english, 'unknown') AS product_category_name_english,
       p.* EXCLUDE (product_id, product_category_name)
FROM stg_products p LEFT JOIN stg_product_category_translation t USING (product_category_name)
