SELECT 'orders' AS feed, order_id AS record_id, failed_rules, landed_at FROM checked_orders WHERE failed_rules <> ''
UNION ALL
SELECT 'products', product_id, failed_rules, landed_at FROM checked_products WHERE failed_rules <> ''
UNION ALL
SELECT 'customers', customer_id, failed_rules, landed_at FROM checked_customers WHERE failed_rules <> ''
UNION ALL
SELECT 'order_items', order_id, 'price_is_valid', landed_at FROM typed_order_items WHERE price IS NULL OR price <= 0
