SELECT order_id, count(*) AS review_count, avg(review_score) AS average_review_score,
       min(review_score) AS minimum_review_score, max(review_score) AS maximum_review_score,
       max(review_creation_date) AS latest_review_date,
       max(review_answer_timestamp) AS latest_review_answer_timestamp
FROM order_reviews
GROUP BY order_id
