-- Customer records with the names of the drop rules that they break.
SELECT *, concat_ws(',',
    CASE WHEN customer_id IS NULL THEN 'customer_id_is_not_null' END,
    CASE WHEN (regexp_full_match(customer_zip_code_prefix, ' *[+-]?[0-9]+ *')
        AND try_cast(trim(customer_zip_code_prefix) AS DOUBLE) BETWEEN 0 AND 99999) IS NOT TRUE
        THEN 'zip_code_valid' END) AS failed_rules
FROM raw_customers
