SELECT * EXCLUDE (landed_at), min(landed_at) AS landed_at, count(*) - 1 AS removed_copies
FROM raw_order_items
GROUP BY ALL
