SELECT order_id, order_item_id, order_status, sk_customer, sk_product, sk_seller, date_day AS sk_date,
    price, freight_value
FROM silver_order_items
    LEFT JOIN silver_orders USING (order_id)
    LEFT JOIN silver_customers USING (customer_id)
    LEFT JOIN dim_customer USING (customer_unique_id)
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_seller USING (seller_id)
    LEFT JOIN dim_date ON order_purchase_timestamp::DATE = date_day
