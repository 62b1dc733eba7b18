SELECT * EXCLUDE (customer_city, customer_state, seller_city, seller_state,
                  product_category_name, product_category_name_english)
FROM int_order_items_enriched
