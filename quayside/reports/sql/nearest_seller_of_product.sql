WITH demand AS (
    SELECT sk_product, zip_code_prefix, latitude, longitude, count(*) AS lines
    FROM fct_order_items JOIN dim_customer USING (sk_customer)
    WHERE sk_product IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
), supply AS (
    SELECT DISTINCT sk_product, seller_id, latitude, longitude
    FROM fct_order_items JOIN dim_seller USING (sk_seller)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), routes AS (
    SELECT sk_product, zip_code_prefix, lines, seller_id AS nearest_seller_id,
        pow(sin(radians(seller.latitude - buyer.latitude) / 2), 2)
            + cos(radians(seller.latitude)) * cos(radians(buyer.latitude))
            * pow(sin(radians(seller.longitude - buyer.longitude) / 2), 2) AS haversine,
        round(2 * 6371 * atan2(sqrt(abs(haversine)), sqrt(abs(1 - haversine))), 3) AS distance_km
    FROM demand AS buyer LEFT JOIN supply AS seller USING (sk_product)
)
SELECT * EXCLUDE (haversine) FROM routes
QUALIFY 1 = row_number() OVER (PARTITION BY sk_product, zip_code_prefix ORDER BY distance_km, nearest_seller_id)
