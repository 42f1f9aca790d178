SELECT state, period, count(*) AS lines, count(DISTINCT sk_customer) AS buyers
FROM fct_order_items JOIN dim_customer USING (sk_customer),
    unnest([strftime(sk_date, '%Y-%m'), strftime(sk_date, '%Y'), 'all']) AS periods(period)
WHERE sk_date IS NOT NULL
GROUP BY ALL
