WITH readable AS (
    SELECT *,
           CASE WHEN table_name IN ('geolocation', 'order_reviews') THEN []
                WHEN table_name IN ('order_items', 'order_payments') THEN [fields[1], try_cast(fields[2] AS INT)::TEXT]
                ELSE [fields[1]] END AS key,
           IF(table_name IN ('customers', 'shop_orders'), fields[:2], key) AS required
    FROM parsed_records
    WHERE reason IS NULL
)
SELECT record_id, 'required' AS violation, load_number, table_name
FROM readable
WHERE list_count(required) < len(required)
UNION ALL
SELECT record_id, 'primary_key', load_number, table_name
FROM readable
WHERE len(key) > 0 AND list_count(key) = len(key)
QUALIFY count() OVER (PARTITION BY load_number, table_name, key) > 1
UNION ALL
SELECT record_id, 'state_length', load_number, table_name
FROM readable
WHERE table_name IN ('customers', 'sellers', 'geolocation') AND len(rtrim(fields[-1], ' ')) > 2
