WITH purchases AS (SELECT order_purchase_timestamp::DATE AS d, count(*) AS n FROM silver_orders GROUP BY d)
SELECT d AS date_day, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
    monthname(d) AS month_name, day(d)::INTEGER AS day_of_month, (dayofweek(d) + 1)::INTEGER AS day_of_week,
    dayname(d) AS day_name, week(d)::INTEGER AS week_of_year, isodow(d) >= 6 AS is_weekend,
    listed IS TRUE AS in_calendar, coalesce(n, 0) AS order_rows
FROM purchases FULL JOIN (SELECT date_day AS d, true AS listed FROM dim_date) USING (d)
WHERE d IS NOT NULL
