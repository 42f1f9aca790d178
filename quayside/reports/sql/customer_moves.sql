SELECT later.valid_from AS noticed_at, earlier.customer_state AS from_state, later.customer_state AS to_state,
    count(*) AS persons
FROM customer_snapshot AS earlier JOIN customer_snapshot AS later USING (customer_unique_id)
WHERE earlier.valid_to = later.valid_from
GROUP BY ALL
