SELECT year, month, state, count(*) AS reviews, count(*) FILTER (review_score BETWEEN 1 AND 5) AS rated,
    count(*) FILTER (review_score IN (1, 2)) AS low_scores,
    avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS avg_score,
    count(*) FILTER (regexp_matches(review_comment_message, '[^ \t\r\n]')) AS commented
FROM fct_order_reviews LEFT JOIN dim_date ON sk_date = date_day LEFT JOIN dim_customer USING (sk_customer)
GROUP BY ALL
