WITH yearly AS (
    SELECT year(sk_date)::INTEGER AS year, category, product_id, count(*) AS lines,
        sum(price)::DECIMAL(22, 2) AS revenue
    FROM fct_order_items JOIN product_categories USING (sk_product)
    WHERE sk_date IS NOT NULL
    GROUP BY ALL
)
SELECT year, category,
    (row_number() OVER (PARTITION BY year, category ORDER BY revenue DESC, product_id))::INTEGER AS position,
    product_id, lines, revenue
FROM yearly
QUALIFY position <= 5
