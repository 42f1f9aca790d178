SELECT d::DATE AS date_day, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
    monthname(d) AS month_name, day(d)::INTEGER AS day_of_month, (dayofweek(d) + 1)::INTEGER AS day_of_week,
    dayname(d) AS day_name, week(d)::INTEGER AS week_of_year, isodow(d) >= 6 AS is_weekend
FROM range(DATE '2016-01-01', DATE '2020-01-01', INTERVAL 1 DAY) AS days(d)
