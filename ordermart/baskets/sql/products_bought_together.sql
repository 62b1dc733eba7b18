SELECT pair.a AS product_a, pair.b AS product_b, pair.together AS pair_orders,
       of_a.together AS orders_a, of_b.together AS orders_b,
       pair.together * (SELECT count(DISTINCT order_id) FROM basket_contents) / (orders_a * orders_b) AS lift
FROM shared_basket_counts pair
JOIN shared_basket_counts of_a ON of_a.a = pair.a AND of_a.b = pair.a
JOIN shared_basket_counts of_b ON of_b.a = pair.b AND of_b.b = pair.b
WHERE pair.a < pair.b AND pair.together >= 2
