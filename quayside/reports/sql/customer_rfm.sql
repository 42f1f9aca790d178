WITH habits AS (
    SELECT customer_unique_id,
        (max(max(purchased_at::DATE)) OVER () - max(purchased_at::DATE))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS frequency, coalesce(sum(price), 0)::DECIMAL(22, 2) AS monetary
    FROM standing_orders LEFT JOIN silver_order_items USING (order_id)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM habits
