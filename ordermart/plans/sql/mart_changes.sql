WITH candidate AS (
    WITH customers AS (FROM synced_customers), products AS (FROM synced_products), sellers AS (FROM synced_sellers),
         shop_orders AS (FROM synced_orders), order_items AS (FROM synced_items),
         order_payments AS (FROM synced_payments), order_reviews AS (FROM synced_reviews)
    SELECT * FROM {{mart_rows_as_json}}
), cells AS (
    SELECT mart, row_key, is_new, unnest(json_keys(fields)) AS name, unnest(fields -> '$.*')::VARCHAR AS value,
           generate_subscripts(json_keys(fields), 1) AS place
    FROM (SELECT *, FALSE AS is_new FROM mart_rows_as_json UNION ALL SELECT *, TRUE FROM candidate)
), compared AS (
    SELECT mart, row_key, name, place, count() FILTER (NOT is_new) AS old_rows, count() FILTER (is_new) AS new_rows,
           list_sort(list(DISTINCT value) FILTER (NOT is_new)) != list_sort(list(DISTINCT value) FILTER (is_new))
           AND NOT (name LIKE 'average%' AND count(try_cast(value AS DOUBLE)) = count()
                    AND max(try_cast(value AS DOUBLE)) - min(try_cast(value AS DOUBLE)) <= 0.000001) AS changed
    FROM cells
    GROUP BY mart, row_key, name, place
)
SELECT mart, row_key,
       CASE WHEN max(old_rows) = 0 THEN 'insert' WHEN max(new_rows) = 0 THEN 'delete' ELSE 'update' END AS operation,
       max(old_rows) AS published_rows, max(new_rows) AS candidate_rows,
       IF(operation = 'update', ifnull(string_agg(name, ',' ORDER BY place) FILTER (changed), ''), NULL)
           AS changed_columns
FROM compared
GROUP BY mart, row_key
HAVING published_rows != candidate_rows OR bool_or(changed)
