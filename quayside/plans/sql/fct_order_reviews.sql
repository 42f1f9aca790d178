WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(review_creation_date,
            ' *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *')
        THEN try_cast(trim(review_creation_date) AS TIMESTAMP)::DATE END AS written_on
    FROM silver_order_reviews
)
SELECT review_id, order_id, sk_customer, date_day AS sk_date, review_score, review_comment_message, review_creation_date
FROM dated
    LEFT JOIN silver_orders USING (order_id)
    LEFT JOIN silver_customers USING (customer_id)
    LEFT JOIN dim_customer USING (customer_unique_id)
    LEFT JOIN dim_date ON written_on = date_day
