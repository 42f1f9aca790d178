SELECT order_id, order_status, order_purchase_timestamp::DATE AS purchase_date,
    date_diff('second', order_purchase_timestamp, order_approved_at) AS approval_seconds,
    date_diff('second', order_approved_at, order_delivered_carrier_date) AS handling_seconds,
    date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) AS transit_seconds,
    date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS total_seconds,
    (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER AS days_late,
    days_late > 0 AS is_late,
    (approval_seconds < 0 OR handling_seconds < 0 OR transit_seconds < 0 OR total_seconds < 0) IS TRUE AS out_of_order
FROM current_orders
