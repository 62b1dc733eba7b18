WITH RECURSIVE links AS MATERIALIZED (FROM shared_basket_counts WHERE a != b AND together >= 2),
smallest (product_id, group_id) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id FROM basket_contents
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM smallest changed JOIN links ON a = changed.product_id JOIN recurring.smallest known ON known.product_id = b
    WHERE changed.group_id < known.group_id
    GROUP BY b
)
SELECT product_id, group_id, count() OVER (PARTITION BY group_id) AS group_size,
       (SELECT count() FROM links WHERE a = product_id) AS link_count
FROM smallest
