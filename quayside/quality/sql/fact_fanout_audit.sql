WITH silver(table_name, order_id, silver_rows, silver_amount) AS (
    SELECT 'fct_order_items', order_id, count(*), sum(price) FROM silver_order_items GROUP BY order_id
    UNION ALL SELECT 'fct_order_payments', order_id, count(*), coalesce(sum(payment_value), 0)
        FROM silver_order_payments GROUP BY order_id
    UNION ALL SELECT 'fct_order_reviews', order_id, count(*), NULL FROM silver_order_reviews GROUP BY order_id
), gold(table_name, order_id, fact_rows, fact_amount) AS (
    SELECT 'fct_order_items', order_id, count(*), sum(price) FROM fct_order_items GROUP BY order_id
    UNION ALL SELECT 'fct_order_payments', order_id, count(*), coalesce(sum(payment_value), 0)
        FROM fct_order_payments GROUP BY order_id
    UNION ALL SELECT 'fct_order_reviews', order_id, count(*), NULL FROM fct_order_reviews GROUP BY order_id
)
SELECT silver.table_name, silver.order_id, silver_rows, fact_rows, silver_amount::DECIMAL(22, 2) AS silver_amount,
    fact_amount::DECIMAL(22, 2) AS fact_amount, (fact_amount - silver_amount)::DECIMAL(22, 2) AS excess_amount
FROM silver JOIN gold ON silver.table_name = gold.table_name AND silver.order_id IS NOT DISTINCT FROM gold.order_id
WHERE silver_rows <> fact_rows
