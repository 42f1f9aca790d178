WITH days AS (
    SELECT date_day, is_weekend, count(sk_date) AS lines, coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
    FROM dim_date LEFT JOIN fct_order_items ON sk_date = date_day
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (ORDER BY date_day ROWS 6 PRECEDING))::DECIMAL(22, 2) AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY year(date_day) ORDER BY date_day))::DECIMAL(22, 2) AS revenue_ytd,
    lag(revenue, 364) OVER (ORDER BY date_day) AS revenue_year_before
FROM days
