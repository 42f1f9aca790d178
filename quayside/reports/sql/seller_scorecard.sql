WITH sales AS (
    SELECT seller_id, seller_state, sk_seller, count(price) AS lines,
        coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue,
        count(DISTINCT order_id) AS orders, count(DISTINCT sk_customer) AS customers
    FROM dim_seller LEFT JOIN fct_order_items USING (sk_seller)
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT seller_id, seller_state, lines, revenue, orders, customers, count(*) FILTER (is_late) AS late_orders,
    avg(is_late::INTEGER) AS late_rate, avg(order_score) AS avg_score
FROM sales
    LEFT JOIN (SELECT DISTINCT sk_seller, order_id FROM fct_order_items) USING (sk_seller)
    LEFT JOIN order_fulfilment USING (order_id)
    LEFT JOIN order_scores USING (order_id)
GROUP BY ALL
