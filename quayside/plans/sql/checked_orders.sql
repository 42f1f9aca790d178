-- Typed orders with the names of the drop rules that they break.
SELECT *, concat_ws(',',
    CASE WHEN customer_id IS NULL THEN 'customer_id_not_null' END,
    CASE WHEN order_id IS NULL THEN 'order_id_not_null' END,
    CASE WHEN order_status IS NULL OR order_status NOT IN
        ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'unavailable', 'canceled')
        THEN 'order_status_valid' END) AS failed_rules
FROM typed_orders
