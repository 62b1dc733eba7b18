WITH RECURSIVE contents AS MATERIALIZED (
    SELECT DISTINCT order_id, product_category_name AS category, count(DISTINCT order_id) OVER () AS baskets
    FROM order_items JOIN stg_products USING (product_id)
    WHERE category IS NOT NULL
),
occurrences (order_id, categories, baskets) AS (
    SELECT DISTINCT order_id, []::TEXT[], baskets FROM contents
    UNION ALL
    SELECT order_id, list_append(categories, category), o.baskets
    FROM occurrences o JOIN contents USING (order_id)
    WHERE categories = [] OR categories[-1] < category
    QUALIFY 1000 * count() OVER (PARTITION BY categories, category) >= greatest(5000, o.baskets)
)
SELECT categories, len(categories)::INT AS set_size, count() AS order_count, count() / baskets AS support
FROM occurrences
WHERE categories != []
GROUP BY categories, baskets
