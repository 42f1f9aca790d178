SELECT order_id, payment_sequential, payment_type, sk_customer, date_day AS sk_date,
    payment_value, payment_installments
FROM silver_order_payments
    LEFT JOIN silver_orders USING (order_id)
    LEFT JOIN silver_customers USING (customer_id)
    LEFT JOIN dim_customer USING (customer_unique_id)
    LEFT JOIN dim_date ON order_purchase_timestamp::DATE = date_day
