SELECT order_id, avg(review_score) AS order_score
FROM fct_order_reviews
WHERE review_score BETWEEN 1 AND 5
GROUP BY order_id
