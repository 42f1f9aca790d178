WITH versions AS (
    SELECT *, valid_from = min(valid_from) OVER (PARTITION BY customer_unique_id) AS is_first FROM customer_snapshot
)
SELECT year(sk_date)::INTEGER AS year, customer_state AS state_then, state AS state_now, count(*) AS lines,
    count(DISTINCT customer_unique_id) AS customers, sum(price)::DECIMAL(22, 2) AS revenue
FROM fct_order_items JOIN dim_customer USING (sk_customer) JOIN versions USING (customer_unique_id)
WHERE (is_first OR valid_from <= sk_date) AND sk_date < coalesce(valid_to, TIMESTAMP 'infinity')
GROUP BY ALL
