SELECT * FROM silver_orders
QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC,
    list_position(
        ['created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'unavailable', 'canceled'],
        order_status) DESC,
    customer_id DESC, order_purchase_timestamp DESC, order_approved_at DESC, order_delivered_carrier_date DESC,
    order_delivered_customer_date DESC, order_estimated_delivery_date DESC)
