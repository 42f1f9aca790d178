SELECT customer_unique_id, product_id, purchased_at >= TIMESTAMP '2019-01-01' AS held_out
FROM silver_order_items JOIN identity_bridge USING (order_id)
