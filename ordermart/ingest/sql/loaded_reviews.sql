SELECT load_number, n AS review_row_id, fields[1] AS review_id, fields[2] AS order_id, fields[3]::INT AS review_score,
       fields[4] AS review_comment_title, fields[5] AS review_comment_message,
       fields[6]::TIMESTAMP AS review_creation_date, fields[7]::TIMESTAMP AS review_answer_timestamp
FROM numbered_records
WHERE table_name = 'order_reviews'
