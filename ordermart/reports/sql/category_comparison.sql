SELECT product_category_name_english, total_product_revenue, item_count, average_item_price, total_freight_value,
       row_number() OVER (ORDER BY total_product_revenue DESC, product_category_name_english)::INT AS revenue_rank,
       row_number() OVER (ORDER BY item_count DESC, product_category_name_english)::INT AS volume_rank,
       row_number() OVER (ORDER BY average_item_price DESC, product_category_name_english)::INT AS price_rank,
       total_product_revenue / nullif(sum(total_product_revenue) OVER (), 0) AS revenue_share,
       total_freight_value / item_count AS freight_per_item
FROM mart_product_category_performance
