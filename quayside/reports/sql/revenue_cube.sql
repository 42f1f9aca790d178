SELECT grouping(year, state, seller_state)::INTEGER AS level, year, state AS customer_state, seller_state,
    count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT sk_customer) AS customers,
    sum(price)::DECIMAL(22, 2) AS revenue
FROM fct_order_items
    LEFT JOIN dim_date ON sk_date = date_day
    LEFT JOIN dim_customer USING (sk_customer)
    LEFT JOIN dim_seller USING (sk_seller)
GROUP BY CUBE (year, state, seller_state)
HAVING count(*) > 0
