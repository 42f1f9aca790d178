WITH cells(table_name, column_name, value) AS (
    SELECT 'dim_customer', 'sk_customer', sk_customer FROM dim_customer
    UNION ALL SELECT 'dim_customer', 'customer_unique_id', customer_unique_id FROM dim_customer
    UNION ALL SELECT 'dim_seller', 'sk_seller', sk_seller FROM dim_seller
    UNION ALL SELECT 'dim_seller', 'seller_id', seller_id FROM dim_seller
    UNION ALL SELECT 'dim_product', 'sk_product', sk_product FROM dim_product
    UNION ALL SELECT 'dim_product', 'product_id', product_id FROM dim_product
    UNION ALL SELECT 'dim_date', 'date_day', date_day::VARCHAR FROM dim_date
    UNION ALL SELECT 'int_geolocation', 'zip_code_prefix', zip_code_prefix FROM int_geolocation
    UNION ALL SELECT 'fct_order_reviews', 'review_id', review_id FROM fct_order_reviews
)
SELECT *, count(*) AS row_count FROM cells WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
