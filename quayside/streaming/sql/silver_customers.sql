SELECT * EXCLUDE (failed_rules) FROM checked_customers WHERE failed_rules = ''
