SELECT DISTINCT * EXCLUDE (landed_at) FROM silver_order_reviews
