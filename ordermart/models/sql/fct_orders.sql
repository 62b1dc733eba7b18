SELECT * EXCLUDE (customer_city, customer_state) FROM int_orders_enriched
