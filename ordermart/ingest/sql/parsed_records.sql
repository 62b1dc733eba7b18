-- Column kinds: s is text, i a whole number, d a coordinate, m money and t a time.
WITH layouts (table_name, kinds, names) AS (VALUES
    ('customers', 'ssiss', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix']),
    ('geolocation', 'iddss', ['geolocation_zip_code_prefix', 'geolocation_lat', 'geolocation_lng']),
    ('products', 'ssiiiiiii', ['product_id', 'product_category_name', 'product_name_lenght',
        'product_description_lenght', 'product_photos_qty', 'product_weight_g', 'product_length_cm',
        'product_height_cm', 'product_width_cm']),
    ('sellers', 'siss', ['seller_id', 'seller_zip_code_prefix']),
    ('shop_orders', 'sssttttt', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp',
        'order_approved_at', 'order_delivered_carrier_date', 'order_delivered_customer_date',
        'order_estimated_delivery_date']),
    ('order_items', 'sisstmm', ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date',
        'price', 'freight_value']),
    ('order_payments', 'sisim', ['order_id', 'payment_sequential', 'payment_type', 'payment_installments',
        'payment_value']),
    ('order_reviews', 'ssisstt', ['review_id', 'order_id', 'review_score', 'review_comment_title',
        'review_comment_message', 'review_creation_date', 'review_answer_timestamp']),
    ('product_category_translation', 'ss', [])
),
cut AS (
    -- Split at the quotes, every other part lies outside them, and only its commas end a field.
    SELECT *,
           [IF(i % 2 = 1, replace(part, ',', chr(31)), part) FOR part, i IN string_split(record_text, '"')] AS marked,
           [CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE nullif(raw, '') END
            FOR raw IN string_split(array_to_string(marked, '"'), chr(31))] AS fields
    FROM csv_records JOIN layouts USING (table_name)
    WHERE record_number != 0
),
judged AS (
    SELECT *, list_position([
        field IS NULL OR CASE kinds[i]
            WHEN 'i' THEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS INT) IS NOT NULL
            WHEN 'd' THEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?')
            WHEN 'm' THEN regexp_full_match(field, '[+-]?[\d.]+') AND try_cast(field AS DECIMAL(12, 2)) IS NOT NULL
            WHEN 't' THEN try_cast(field AS TIMESTAMP)::TEXT IS NOT DISTINCT FROM field
            ELSE true
        END FOR field, i IN fields], false) AS first_bad
    FROM cut
)
SELECT record_id, load_number, table_name, file_name, record_number,
       CASE WHEN len(marked) % 2 = 0 THEN 'open_quote'
            WHEN len(fields) != len(kinds) THEN 'field_count'
            WHEN first_bad IS NOT NULL THEN 'bad_value' END AS reason,
       IF(reason = 'bad_value', names[first_bad], NULL) AS column_name,
       fields
FROM judged
