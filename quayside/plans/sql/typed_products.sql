-- Every raw row with its conversions applied, and the untouched row as raw.
SELECT delivered.* REPLACE (
    CASE WHEN regexp_full_match(product_name_lenght, spelling)
        THEN try_cast(trunc(try_cast(trim(product_name_lenght) AS DOUBLE)) AS INTEGER) END AS product_name_lenght,
    CASE WHEN regexp_full_match(product_description_lenght, spelling)
        THEN try_cast(trunc(try_cast(trim(product_description_lenght) AS DOUBLE)) AS INTEGER)
        END AS product_description_lenght,
    CASE WHEN regexp_full_match(product_photos_qty, spelling)
        THEN try_cast(trunc(try_cast(trim(product_photos_qty) AS DOUBLE)) AS INTEGER) END AS product_photos_qty,
    CASE WHEN regexp_full_match(product_weight_g, spelling) AND isfinite(try_cast(trim(product_weight_g) AS DOUBLE))
        THEN try_cast(trim(product_weight_g) AS DOUBLE) END AS product_weight_g,
    CASE WHEN regexp_full_match(product_length_cm, spelling) AND isfinite(try_cast(trim(product_length_cm) AS DOUBLE))
        THEN try_cast(trim(product_length_cm) AS DOUBLE) END AS product_length_cm,
    CASE WHEN regexp_full_match(product_height_cm, spelling) AND isfinite(try_cast(trim(product_height_cm) AS DOUBLE))
        THEN try_cast(trim(product_height_cm) AS DOUBLE) END AS product_height_cm,
    CASE WHEN regexp_full_match(product_width_cm, spelling) AND isfinite(try_cast(trim(product_width_cm) AS DOUBLE))
        THEN try_cast(trim(product_width_cm) AS DOUBLE) END AS product_width_cm
), delivered AS raw
FROM raw_products AS delivered,
    (SELECT ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS spelling)
