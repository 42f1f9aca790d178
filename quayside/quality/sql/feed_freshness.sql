WITH landings(feed, landed_at) AS (
    SELECT 'customers', landed_at FROM raw_customers
    UNION ALL SELECT 'orders', landed_at FROM raw_orders
    UNION ALL SELECT 'order_items', landed_at FROM raw_order_items
    UNION ALL SELECT 'order_payments', landed_at FROM raw_order_payments
    UNION ALL SELECT 'order_reviews', landed_at FROM raw_order_reviews
    UNION ALL SELECT 'products', landed_at FROM raw_products
    UNION ALL SELECT 'sellers', landed_at FROM raw_sellers
    UNION ALL SELECT 'geolocation', landed_at FROM raw_geolocation
    UNION ALL SELECT 'category_translation', landed_at FROM raw_category_translation
), paused AS (
    SELECT feed, landed_at::DATE AS day, day - lag(day) OVER (PARTITION BY feed ORDER BY day) AS pause FROM landings
)
SELECT feed, count(day) AS row_count, count(DISTINCT day) AS delivery_days, min(day) AS first_day, max(day) AS last_day,
    nullif(max(pause), 0)::INTEGER AS longest_gap_days, (max(max(day)) OVER () - max(day))::INTEGER AS days_behind
FROM (VALUES ('customers'), ('orders'), ('order_items'), ('order_payments'), ('order_reviews'), ('products'),
    ('sellers'), ('geolocation'), ('category_translation')) AS feeds(feed)
LEFT JOIN paused USING (feed)
GROUP BY feed
