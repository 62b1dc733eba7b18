WITH RECURSIVE links AS MATERIALIZED (
    SELECT a, b, together / sum(together) OVER (PARTITION BY a) AS share FROM shared_basket_counts WHERE a != b
),
ranks (step, product_id, neighbour_count, n, score) AS (
    SELECT 0, a, count() - 1, count() OVER (), 1 / count() OVER () FROM shared_basket_counts GROUP BY a
    UNION ALL
    SELECT step + 1, product_id, neighbour_count, n,
           0.15::DOUBLE / n + 0.85 * (ifnull(received, 0) + sum(IF(neighbour_count = 0, score, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (SELECT b, sum(score * share) AS received FROM ranks JOIN links ON a = product_id GROUP BY b)
        ON b = product_id
    WHERE step < 10
)
SELECT product_id, neighbour_count, score FROM ranks WHERE step = 10
