SELECT 'fct_order_items' AS table_name, order_id, order_item_id AS line_no,
    count(*) AS row_count, count(DISTINCT fact) AS variant_count
FROM fct_order_items AS fact GROUP BY order_id, order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_order_payments', order_id, payment_sequential, count(*), count(DISTINCT fact)
FROM fct_order_payments AS fact GROUP BY order_id, payment_sequential HAVING count(*) > 1
