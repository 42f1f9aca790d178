SELECT * FROM identity_bridge WHERE purchased_at IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
