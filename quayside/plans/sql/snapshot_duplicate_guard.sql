SELECT customer_unique_id, count(*) AS source_rows, count(DISTINCT [customer_city, customer_state]) AS distinct_places,
    bool_or(landed_at < TIMESTAMP '2018-01-01')::BIGINT AS stored_versions
FROM silver_customers
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
HAVING count(*) > 1
