WITH held AS (
    SELECT customer_unique_id, run_no, [customer_zip_code_prefix, customer_city, customer_state] AS address
    FROM silver_customers JOIN replay_runs ON landed_at < landed_before
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_unique_id, run_no
        ORDER BY customer_id DESC, customer_zip_code_prefix, customer_city, customer_state)
), changed AS (
    SELECT * FROM held
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_unique_id ORDER BY run_no)
)
SELECT person.*, min(run_no) AS inserted_run, max(run_no) AS address_run
FROM dim_customer AS person JOIN changed ON person.customer_unique_id IS NOT DISTINCT FROM changed.customer_unique_id
GROUP BY ALL
