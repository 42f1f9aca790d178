SELECT * EXCLUDE (raw) FROM typed_order_items WHERE price > 0
