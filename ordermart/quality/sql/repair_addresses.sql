WITH addresses (table_name, row_key, zip_code_prefix, own_city, own_state) AS (
    SELECT 'customers', customer_id, customer_zip_code_prefix, lower(customer_city), customer_state FROM stg_customers
    UNION ALL
    SELECT 'sellers', seller_id, seller_zip_code_prefix, lower(seller_city), seller_state FROM stg_sellers
), judged AS (
    SELECT *,
           CASE WHEN ifnull(city, '') = '' THEN 'unchecked' WHEN ifnull(own_city, '') = '' THEN 'filled'
                WHEN own_city = city THEN 'confirmed'
                WHEN strip_accents(own_city) = strip_accents(city) THEN 'respelled' ELSE 'conflict' END AS city_finding,
           CASE WHEN ifnull(state, '') = '' THEN 'unchecked' WHEN ifnull(own_state, '') = '' THEN 'filled'
                WHEN own_state = state THEN 'confirmed'
                WHEN strip_accents(own_state) = strip_accents(state) THEN 'respelled'
                ELSE 'conflict' END AS state_finding
    FROM addresses LEFT JOIN zip_prefix_centres USING (zip_code_prefix)
)
SELECT table_name, row_key, IF(city_finding IN ('filled', 'respelled'), city, nullif(own_city, '')) AS city,
       IF(state_finding IN ('filled', 'respelled'), state, nullif(own_state, '')) AS state, city_finding, state_finding
FROM judged
