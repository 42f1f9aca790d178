-- Every raw row with its conversions applied, and the untouched row as raw.
SELECT delivered.* REPLACE (
    CASE WHEN regexp_full_match(geolocation_lat, spelling) AND isfinite(try_cast(trim(geolocation_lat) AS DOUBLE))
        THEN try_cast(trim(geolocation_lat) AS DOUBLE) END AS geolocation_lat,
    CASE WHEN regexp_full_match(geolocation_lng, spelling) AND isfinite(try_cast(trim(geolocation_lng) AS DOUBLE))
        THEN try_cast(trim(geolocation_lng) AS DOUBLE) END AS geolocation_lng
), delivered AS raw
FROM raw_geolocation AS delivered,
    (SELECT ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS spelling)
