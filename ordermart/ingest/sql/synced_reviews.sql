SELECT * EXCLUDE (change_id, operation)
FROM (
    FROM order_reviews
    UNION ALL BY NAME
    SELECT change_id, operation, review_row_id, review_row.*
    FROM detail_changes
    WHERE table_name = 'order_reviews' AND review_row IS NOT NULL
)
WHERE review_row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_row_id ORDER BY change_id DESC NULLS LAST) = 1
    AND operation IS DISTINCT FROM 'delete'
