WITH by_type AS (
    SELECT year, quarter, payment_type, count(*) AS payments, coalesce(sum(payment_value), 0)::DECIMAL(22, 2) AS paid,
        avg(payment_installments) AS avg_installments
    FROM fct_order_payments LEFT JOIN dim_date ON sk_date = date_day
    GROUP BY ALL
)
SELECT year, quarter, payment_type, payments, paid,
    paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY year, quarter), 0)::DOUBLE AS share, avg_installments
FROM by_type
