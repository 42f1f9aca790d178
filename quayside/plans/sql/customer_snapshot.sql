WITH offered AS (
    SELECT * FROM silver_customers JOIN replay_runs ON landed_at < landed_before
    WHERE customer_unique_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_unique_id, run_no
        ORDER BY customer_id DESC, customer_zip_code_prefix, customer_city, customer_state)
), opened AS (
    SELECT * FROM offered
    WINDOW person AS (PARTITION BY customer_unique_id ORDER BY run_no)
    QUALIFY row_number() OVER person = 1
        OR customer_city IS DISTINCT FROM lag(customer_city) OVER person
        OR customer_state IS DISTINCT FROM lag(customer_state) OVER person
)
SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, run_time AS valid_from,
    lead(run_time) OVER (PARTITION BY customer_unique_id ORDER BY run_no) AS valid_to,
    md5(customer_unique_id || '|' || strftime(run_time, '%Y-%m-%d %H:%M:%S')) AS scd_id
FROM opened
