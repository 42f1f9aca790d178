WITH spans AS (
    SELECT state, purchased_at::DATE AS opens,
        greatest(coalesce(order_delivered_customer_date::DATE, DATE 'infinity'), purchased_at::DATE) AS closes
    FROM standing_orders JOIN current_orders USING (order_id)
)
SELECT date_day, state, count(*) FILTER (opens = date_day) AS opened, count(*) FILTER (closes = date_day) AS closed,
    count(*) FILTER (opens <= date_day AND date_day < closes) AS open_orders
FROM dim_date, spans
GROUP BY date_day, state
