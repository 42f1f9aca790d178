SELECT (date_trunc('week', landed_at) - to_weeks(back::INTEGER))::TIMESTAMP AS window_start, category,
    count(*) AS lines, sum(price)::DECIMAL(22, 2) AS revenue
FROM silver_order_items LEFT JOIN product_categories USING (product_id), range(4) AS weeks(back)
GROUP BY ALL
