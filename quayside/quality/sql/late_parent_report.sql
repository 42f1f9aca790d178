WITH children(child_feed, parent_feed, landed_at, parent_at) AS (
    SELECT 'order_items', 'orders', landed_at,
        (SELECT min(landed_at) FROM raw_orders WHERE order_id = child.order_id)
    FROM raw_order_items AS child WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'order_items', 'products', landed_at,
        (SELECT min(landed_at) FROM raw_products WHERE product_id = child.product_id)
    FROM raw_order_items AS child WHERE product_id IS NOT NULL
    UNION ALL
    SELECT 'order_items', 'sellers', landed_at,
        (SELECT min(landed_at) FROM raw_sellers WHERE seller_id = child.seller_id)
    FROM raw_order_items AS child WHERE seller_id IS NOT NULL
    UNION ALL
    SELECT 'order_payments', 'orders', landed_at,
        (SELECT min(landed_at) FROM raw_orders WHERE order_id = child.order_id)
    FROM raw_order_payments AS child WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'order_reviews', 'orders', landed_at,
        (SELECT min(landed_at) FROM raw_orders WHERE order_id = child.order_id)
    FROM raw_order_reviews AS child WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'orders', 'customers', landed_at,
        (SELECT min(landed_at) FROM raw_customers WHERE customer_id = child.customer_id)
    FROM raw_orders AS child WHERE customer_id IS NOT NULL
)
SELECT child_feed, parent_feed, date_trunc('month', landed_at)::DATE AS month_start, count(*) AS child_rows,
    count(*) - count(parent_at) AS orphan_rows, count(*) FILTER (parent_at::DATE > landed_at::DATE) AS waiting_rows,
    (max(parent_at::DATE - landed_at::DATE) FILTER (parent_at::DATE > landed_at::DATE))::INTEGER AS max_wait_days
FROM children
GROUP BY ALL
