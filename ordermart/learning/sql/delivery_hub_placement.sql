WITH RECURSIVE points AS MATERIALIZED (
    SELECT zip_code_prefix AS area, latitude AS y, longitude AS x, count() AS weight
    FROM shop_orders
    JOIN customers USING (customer_id)
    JOIN zip_prefix_centres ON zip_code_prefix = customer_zip_code_prefix
    GROUP BY ALL
),
seeds (chosen) AS (
    SELECT []::DOUBLE[][]
    UNION ALL
    SELECT list_append(chosen, first([y, x] ORDER BY need DESC, area))
    FROM (
        SELECT *, weight * ifnull(list_min([(y - hub[1]) ** 2 + (x - hub[2]) ** 2 FOR hub IN chosen]), 1) AS need
        FROM seeds, points
    )
    WHERE len(chosen) < 8 AND need > 0
    GROUP BY chosen
),
hubs (step, hub_number, latitude, longitude, order_count) AS (
    SELECT 0, generate_subscripts(chosen, 1)::INT, unnest(chosen)[1], unnest(chosen)[2], 0::BIGINT
    FROM (SELECT arg_max(chosen, len(chosen)) AS chosen FROM seeds)
    UNION ALL
    SELECT step + 1, hub_number, ifnull(sum(mine * y) / sum(mine), latitude),
           ifnull(sum(mine * x) / sum(mine), longitude), ifnull(sum(mine), 0)::BIGINT
    FROM (
        SELECT *, IF(row_number() OVER by_distance = 1, weight, NULL) AS mine
        FROM hubs, points
        WINDOW by_distance AS (PARTITION BY area ORDER BY (y - latitude) ** 2 + (x - longitude) ** 2, hub_number)
    )
    WHERE step < 10
    GROUP BY step, hub_number, latitude, longitude
)
SELECT * EXCLUDE (step) FROM hubs WHERE step = 10
