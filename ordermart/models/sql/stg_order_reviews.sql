SELECT format('{}-{}', review_id, order_id) AS order_review_key,
       * EXCLUDE (review_row_id) REPLACE (
           trim(review_comment_title, ' ') AS review_comment_title,
           trim(review_comment_message, ' ') AS review_comment_message)
FROM order_reviews
