SELECT review_row_id,
       CASE WHEN review_score IN (1, 2) THEN true WHEN review_score IN (3, 4, 5) THEN false END AS actual_negative
FROM order_reviews
WHERE regexp_matches(review_comment_message, '[^ ]') AND review_creation_date >= '2023-07-01'
