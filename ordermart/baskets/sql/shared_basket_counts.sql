SELECT a.product_id AS a, b.product_id AS b, count() AS together
FROM basket_contents a JOIN basket_contents b USING (order_id)
GROUP BY ALL
