SELECT * EXCLUDE (raw, failed_rules) FROM checked_products WHERE failed_rules = ''
