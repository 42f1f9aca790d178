WITH dated AS (
    SELECT *, date_trunc('month', min(purchased_at) OVER (PARTITION BY customer_unique_id))::DATE AS cohort_month
    FROM standing_orders
    WHERE customer_unique_id IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM dated GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, purchased_at::DATE)::INTEGER AS months_since, count(*) AS orders,
    count(DISTINCT customer_unique_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
