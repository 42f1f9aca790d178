WITH cells(table_name, order_id, column_name, missing) AS (
    SELECT 'dim_customer', NULL::VARCHAR,
        unnest(['sk_customer', 'customer_unique_id']),
        unnest([sk_customer IS NULL, customer_unique_id IS NULL])
    FROM dim_customer
    UNION ALL
    SELECT 'dim_seller', NULL::VARCHAR,
        unnest(['sk_seller', 'seller_id']),
        unnest([sk_seller IS NULL, seller_id IS NULL])
    FROM dim_seller
    UNION ALL
    SELECT 'dim_product', NULL::VARCHAR,
        unnest(['sk_product', 'product_id']),
        unnest([sk_product IS NULL, product_id IS NULL])
    FROM dim_product
    UNION ALL
    SELECT 'dim_date', NULL::VARCHAR,
        unnest(['date_day', 'year', 'quarter', 'month', 'day_of_week', 'is_weekend']),
        unnest([date_day IS NULL, year IS NULL, quarter IS NULL, month IS NULL, day_of_week IS NULL,
            is_weekend IS NULL])
    FROM dim_date
    UNION ALL
    SELECT 'int_geolocation', NULL::VARCHAR,
        unnest(['zip_code_prefix']),
        unnest([zip_code_prefix IS NULL])
    FROM int_geolocation
    UNION ALL
    SELECT 'fct_order_reviews', order_id,
        unnest(['review_id', 'order_id', 'sk_customer', 'sk_date', 'review_score']),
        unnest([review_id IS NULL, order_id IS NULL, sk_customer IS NULL, sk_date IS NULL, review_score IS NULL])
    FROM fct_order_reviews
    UNION ALL
    SELECT 'fct_order_items', order_id,
        unnest(['order_id', 'sk_customer', 'sk_date', 'order_item_id', 'price']),
        unnest([order_id IS NULL, sk_customer IS NULL, sk_date IS NULL, order_item_id IS NULL, price IS NULL])
    FROM fct_order_items
    UNION ALL
    SELECT 'fct_order_payments', order_id,
        unnest(['order_id', 'sk_customer', 'sk_date', 'payment_sequential', 'payment_value']),
        unnest([order_id IS NULL, sk_customer IS NULL, sk_date IS NULL, payment_sequential IS NULL,
            payment_value IS NULL])
    FROM fct_order_payments
)
SELECT table_name, column_name, order_id, count(*) AS row_count FROM cells WHERE missing GROUP BY ALL
