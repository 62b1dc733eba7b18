SELECT CASE WHEN km >= 2000 THEN '2000_plus' WHEN km >= 1000 THEN '1000_to_2000' WHEN km >= 500 THEN '500_to_1000'
            WHEN km >= 100 THEN '100_to_500' WHEN km >= 0 THEN 'under_100' ELSE 'unknown' END AS distance_band,
       count() AS item_count, mean(km) AS average_distance_km, mean(freight_value) AS average_freight_value,
       mean(delivery_days) AS average_delivery_days
FROM (
    SELECT freight_value, delivery_days,
           sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(b.longitude - a.longitude) / 2) ** 2 AS h,
           2 * 6371 * atan2(sqrt(h), sqrt(abs(1 - h))) AS km
    FROM order_items
    JOIN delivered_orders USING (order_id)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN zip_prefix_centres a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN zip_prefix_centres b ON b.zip_code_prefix = customer_zip_code_prefix
)
GROUP BY ALL
