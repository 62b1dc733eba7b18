WITH versions AS (
    SELECT customer_id, change_id, changed_at,
           IF(operation = 'delete', NULL, struct_pack(customer_unique_id, customer_zip_code_prefix,
              customer_city := trim(customer_city, ' '), customer_state := upper(trim(customer_state, ' ')))) AS state
    FROM (
        FROM customers
        UNION BY NAME
        SELECT change_id, changed_at, operation, customer_row.* FROM detail_changes WHERE table_name = 'customers'
    )
    WHERE customer_id IS NOT NULL
),
starts AS (
    SELECT * FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY change_id NULLS FIRST)
)
SELECT customer_id, count(state) OVER history::INT AS period_number, state.*, changed_at AS valid_from,
       lead(changed_at) OVER history AS valid_to, lead(change_id) OVER history IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY customer_id ORDER BY change_id NULLS FIRST)
QUALIFY state IS NOT NULL
