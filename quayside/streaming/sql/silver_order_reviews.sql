SELECT * EXCLUDE (raw) FROM typed_order_reviews
