SELECT year, month, state, category, count(*) AS lines, count(DISTINCT order_id) AS orders,
    sum(price)::DECIMAL(22, 2) AS revenue, coalesce(sum(freight_value), 0)::DECIMAL(22, 2) AS freight
FROM fct_order_items
    LEFT JOIN dim_date ON sk_date = date_day
    LEFT JOIN dim_customer USING (sk_customer)
    LEFT JOIN product_categories USING (sk_product)
GROUP BY ALL
