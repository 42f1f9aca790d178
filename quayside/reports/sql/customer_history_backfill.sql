WITH kept AS (
    SELECT * FROM identity_bridge WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL
    QUALIFY order_id = max(order_id) OVER (PARTITION BY customer_unique_id, purchased_at)
), opening AS (
    SELECT *, row_number() OVER person AS order_no, count(*) OVER (PARTITION BY customer_unique_id) AS all_orders
    FROM kept
    WINDOW person AS (PARTITION BY customer_unique_id ORDER BY purchased_at)
    QUALIFY [city, state] IS DISTINCT FROM lag([city, state]) OVER person
)
SELECT customer_unique_id, (row_number() OVER versions)::INTEGER AS version_no, zip_code_prefix, city, state,
    purchased_at AS valid_from, lead(purchased_at) OVER versions AS valid_to,
    coalesce(lead(order_no) OVER versions, all_orders + 1) - order_no AS orders
FROM opening
WINDOW versions AS (PARTITION BY customer_unique_id ORDER BY purchased_at)
