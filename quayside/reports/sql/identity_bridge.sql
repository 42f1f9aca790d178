WITH buyers AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS records FROM silver_customers
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id
        ORDER BY landed_at DESC, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)
)
SELECT order_id, order_status, order_purchase_timestamp AS purchased_at, customer_id, customer_unique_id,
    customer_zip_code_prefix AS zip_code_prefix, customer_city AS city, customer_state AS state,
    coalesce(records, 0) AS customer_rows
FROM current_orders LEFT JOIN buyers USING (customer_id)
