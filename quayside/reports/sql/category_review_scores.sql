SELECT category, count(*) AS orders, count(order_score) AS rated_orders,
    count(*) FILTER (order_score <= 2) AS low_orders, avg(order_score) AS avg_score
FROM (SELECT DISTINCT order_id, category FROM fct_order_items LEFT JOIN product_categories USING (sk_product))
    LEFT JOIN order_scores USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY category
