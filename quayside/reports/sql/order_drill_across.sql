WITH sold AS (
    SELECT order_id, count(*) AS lines, sum(price) AS revenue, sum(freight_value) AS freight
    FROM fct_order_items GROUP BY order_id
), settled AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS paid,
        string_agg(DISTINCT payment_type, ',' ORDER BY payment_type) AS payment_types
    FROM fct_order_payments GROUP BY order_id
), rated AS (
    SELECT order_id, count(*) AS reviews, avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS avg_score
    FROM fct_order_reviews GROUP BY order_id
)
SELECT order_id, coalesce(lines, 0) AS lines, coalesce(payments, 0) AS payments, coalesce(reviews, 0) AS reviews,
    coalesce(revenue, 0)::DECIMAL(22, 2) AS revenue, coalesce(freight, 0)::DECIMAL(22, 2) AS freight,
    coalesce(paid, 0)::DECIMAL(22, 2) AS paid, payment_types, avg_score
FROM sold FULL JOIN settled USING (order_id) FULL JOIN rated USING (order_id)
WHERE order_id IS NOT NULL
