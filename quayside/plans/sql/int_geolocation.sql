WITH counted AS (
    SELECT *,
        count(geolocation_city) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_city) AS city_rows,
        count(geolocation_state) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_state) AS state_rows
    FROM silver_geolocation
)
SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
    first(geolocation_city ORDER BY city_rows DESC, geolocation_city) AS city,
    first(geolocation_state ORDER BY state_rows DESC, geolocation_state) AS state
FROM counted
GROUP BY geolocation_zip_code_prefix
