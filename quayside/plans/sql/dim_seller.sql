SELECT md5(coalesce(seller_id, '_dbt_utils_surrogate_key_null_')) AS sk_seller, seller_id,
    seller_zip_code_prefix, seller_city, seller_state, lat AS latitude, lng AS longitude
FROM silver_sellers LEFT JOIN int_geolocation ON seller_zip_code_prefix = zip_code_prefix
QUALIFY 1 = row_number() OVER (PARTITION BY seller_id ORDER BY seller_zip_code_prefix, seller_city, seller_state)
