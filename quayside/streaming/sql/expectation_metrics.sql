WITH drop_rules AS (
    SELECT 'orders' AS feed, count(*) AS all_rows,
        unnest(['order_id_not_null', 'customer_id_not_null', 'order_status_valid']) AS rule_name
    FROM raw_orders
    UNION ALL
    SELECT 'products', count(*),
        unnest(['product_id_not_null', 'weight_valid', 'length_valid', 'height_valid', 'width_valid'])
    FROM raw_products
    UNION ALL
    SELECT 'customers', count(*), unnest(['customer_id_is_not_null', 'zip_code_valid']) FROM raw_customers
    UNION ALL
    SELECT 'order_items', count(*), 'price_is_valid' FROM raw_order_items
), failures AS (
    SELECT feed, unnest(string_split(failed_rules, ',')) AS rule_name, 1 AS failure FROM quarantine_dropped_rows
)
SELECT feed, rule_name, 'drop' AS action, all_rows - count(failure) AS passed_rows, count(failure) AS failed_rows
FROM drop_rules LEFT JOIN failures USING (feed, rule_name)
GROUP BY feed, rule_name, all_rows
UNION ALL
SELECT 'products', 'product_category_name_not_null', 'warn',
    count(product_category_name), count(*) - count(product_category_name)
FROM raw_products
