WITH routes AS (
    SELECT price, freight_value,
        pow(sin(radians(seller.latitude - buyer.latitude) / 2), 2)
            + cos(radians(seller.latitude)) * cos(radians(buyer.latitude))
            * pow(sin(radians(seller.longitude - buyer.longitude) / 2), 2) AS haversine,
        2 * 6371 * atan2(sqrt(abs(haversine)), sqrt(abs(1 - haversine))) AS km
    FROM fct_order_items
        LEFT JOIN dim_seller AS seller USING (sk_seller)
        LEFT JOIN dim_customer AS buyer USING (sk_customer)
)
SELECT (floor(km / 100) * 100)::INTEGER AS band_km, count(*) AS lines, sum(price)::DECIMAL(22, 2) AS revenue,
    avg(km) AS avg_distance_km, avg(freight_value) AS avg_freight
FROM routes
GROUP BY band_km
