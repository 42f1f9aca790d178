SELECT state, year(purchase_date) AS year, list(total_seconds) AS seconds
FROM order_fulfilment JOIN identity_bridge USING (order_id)
WHERE total_seconds >= 0
GROUP BY ALL
