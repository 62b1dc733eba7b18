SELECT * FROM int_products_enriched
