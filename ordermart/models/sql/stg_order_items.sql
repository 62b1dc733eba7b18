SELECT format('{}-{}', order_id, order_item_id) AS order_item_key, * FROM order_items
