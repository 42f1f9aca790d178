-- Every raw row with its conversions applied, and the untouched row as raw.
SELECT delivered.* REPLACE (
    CASE WHEN regexp_full_match(order_item_id, spelling)
        THEN try_cast(trunc(try_cast(trim(order_item_id) AS DOUBLE)) AS INTEGER) END AS order_item_id,
    CASE WHEN regexp_full_match(price, spelling)
        THEN try_cast(trim(price) AS DECIMAL(12, 2)) END AS price,
    CASE WHEN regexp_full_match(freight_value, spelling)
        THEN try_cast(trim(freight_value) AS DECIMAL(12, 2)) END AS freight_value
), delivered AS raw
FROM raw_order_items AS delivered,
    (SELECT ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS spelling)
