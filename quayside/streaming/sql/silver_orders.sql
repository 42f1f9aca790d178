SELECT * EXCLUDE (raw, failed_rules) FROM checked_orders WHERE failed_rules = ''
