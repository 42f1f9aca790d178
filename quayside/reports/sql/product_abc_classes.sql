WITH sales AS (
    SELECT product_id, coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
    FROM product_categories LEFT JOIN fct_order_items USING (sk_product)
    GROUP BY product_id
)
SELECT *, row_number() OVER best_first AS position,
    (sum(revenue) OVER best_first)::DECIMAL(22, 2) AS cumulative_revenue,
    CASE WHEN 100 * (cumulative_revenue - revenue) < 80 * sum(revenue) OVER () THEN 'A'
        WHEN 100 * (cumulative_revenue - revenue) < 95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C' END AS abc_class
FROM sales
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
