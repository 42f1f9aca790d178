WITH dated AS (
    SELECT *, order_purchase_timestamp::DATE AS purchase_date, landed_at > purchase_date + INTERVAL 46 DAY AS late
    FROM silver_orders
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT purchase_date, order_status, count(*) FILTER (NOT late) AS order_rows,
    count(DISTINCT order_id) FILTER (NOT late) AS orders, count(*) FILTER (late) AS late_rows
FROM dated
GROUP BY ALL
