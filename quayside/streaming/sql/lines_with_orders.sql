SELECT line.order_id, order_item_id, product_id, price, line.landed_at AS item_landed_at,
    order_status, customer_id, placed.landed_at AS order_landed_at
FROM silver_order_items AS line LEFT JOIN silver_orders AS placed ON line.order_id = placed.order_id
    AND placed.landed_at BETWEEN line.landed_at - INTERVAL 720 HOUR AND line.landed_at + INTERVAL 720 HOUR
