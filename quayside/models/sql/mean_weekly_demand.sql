-- The forecast to beat: each category's mean week before the forecast starts.
SELECT category, count(*) * 7 / (DATE '2019-09-02' - min(min(date_trunc('week', sk_date)::DATE)) OVER ()) AS lines
FROM fct_order_items JOIN product_categories USING (sk_product)
WHERE sk_date < DATE '2019-09-02' AND category IS NOT NULL
GROUP BY category
