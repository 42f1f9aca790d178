WITH sold AS (
    SELECT order_id, count(*) AS n, sum(price) + coalesce(sum(freight_value), 0) AS amount
    FROM silver_order_items GROUP BY order_id
), settled AS (
    SELECT order_id, count(*) AS n, sum(payment_value) AS amount FROM silver_order_payments GROUP BY order_id
)
SELECT order_id, coalesce(sold.n, 0) AS lines, coalesce(settled.n, 0) AS payments,
    coalesce(sold.amount, 0)::DECIMAL(22, 2) AS billed, coalesce(settled.amount, 0)::DECIMAL(22, 2) AS paid,
    (billed - paid)::DECIMAL(22, 2) AS balance,
    CASE WHEN lines = 0 THEN 'no_lines' WHEN payments = 0 THEN 'unpaid' WHEN balance = 0 THEN 'settled'
        WHEN balance > 0 THEN 'underpaid' ELSE 'overpaid' END AS status
FROM sold FULL JOIN settled USING (order_id)
WHERE order_id IS NOT NULL
