SELECT md5(coalesce(customer_unique_id, '_dbt_utils_surrogate_key_null_')) AS sk_customer, customer_unique_id,
    customer_zip_code_prefix AS zip_code_prefix, customer_city AS city, customer_state AS state,
    lat AS latitude, lng AS longitude
FROM silver_customers LEFT JOIN int_geolocation AS place ON customer_zip_code_prefix = place.zip_code_prefix
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_unique_id ORDER BY customer_id DESC, customer_zip_code_prefix, customer_city, customer_state)
