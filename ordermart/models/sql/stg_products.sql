SELECT * REPLACE (lower(trim(product_category_name, ' ')) AS product_category_name)
         RENAME (product_name_lenght AS product_name_length, product_description_lenght AS product_description_length)
FROM products
