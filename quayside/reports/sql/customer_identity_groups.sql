WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM silver_customers WHERE customer_unique_id IS NOT NULL
), reached(customer_unique_id, other) AS (
    SELECT customer_unique_id, customer_unique_id FROM accounts
    UNION
    SELECT reached.customer_unique_id, onward.customer_unique_id
    FROM reached
        JOIN accounts AS held ON held.customer_unique_id = other
        JOIN accounts AS onward ON onward.customer_id = held.customer_id
), grouped AS (
    SELECT customer_unique_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_unique_id
), ids AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_customer_ids
    FROM grouped JOIN accounts USING (customer_unique_id) GROUP BY group_id
)
SELECT customer_unique_id, group_id, group_size, group_customer_ids FROM grouped JOIN ids USING (group_id)
