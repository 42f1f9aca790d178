WITH orphans(child_table, column_name, parent_table, value) AS (
    SELECT 'order_items', 'order_id', 'orders', order_id
    FROM silver_order_items ANTI JOIN silver_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', 'product_id', 'products', product_id
    FROM silver_order_items ANTI JOIN silver_products USING (product_id)
    UNION ALL
    SELECT 'order_items', 'seller_id', 'sellers', seller_id
    FROM silver_order_items ANTI JOIN silver_sellers USING (seller_id)
    UNION ALL
    SELECT 'order_payments', 'order_id', 'orders', order_id
    FROM silver_order_payments ANTI JOIN silver_orders USING (order_id)
    UNION ALL
    SELECT 'order_reviews', 'order_id', 'orders', order_id
    FROM silver_order_reviews ANTI JOIN silver_orders USING (order_id)
    UNION ALL
    SELECT 'orders', 'customer_id', 'customers', customer_id
    FROM silver_orders ANTI JOIN silver_customers USING (customer_id)
    UNION ALL
    SELECT 'products', 'product_category_name', 'category_translation', product_category_name
    FROM silver_products ANTI JOIN silver_category_translation USING (product_category_name)
    UNION ALL
    SELECT 'customers', 'customer_zip_code_prefix', 'geolocation', customer_zip_code_prefix
    FROM silver_customers ANTI JOIN silver_geolocation ON customer_zip_code_prefix = geolocation_zip_code_prefix
    UNION ALL
    SELECT 'sellers', 'seller_zip_code_prefix', 'geolocation', seller_zip_code_prefix
    FROM silver_sellers ANTI JOIN silver_geolocation ON seller_zip_code_prefix = geolocation_zip_code_prefix
)
SELECT *, count(*) AS row_count FROM orphans WHERE value IS NOT NULL GROUP BY ALL
