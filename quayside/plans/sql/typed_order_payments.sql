-- Every raw row with its conversions applied, and the untouched row as raw.
SELECT delivered.* REPLACE (
    CASE WHEN regexp_full_match(payment_sequential, spelling)
        THEN try_cast(trunc(try_cast(trim(payment_sequential) AS DOUBLE)) AS INTEGER) END AS payment_sequential,
    CASE WHEN regexp_full_match(payment_installments, spelling)
        THEN try_cast(trunc(try_cast(trim(payment_installments) AS DOUBLE)) AS INTEGER) END AS payment_installments,
    CASE WHEN regexp_full_match(payment_value, spelling)
        THEN try_cast(trim(payment_value) AS DECIMAL(12, 2)) END AS payment_value
), delivered AS raw
FROM raw_order_payments AS delivered,
    (SELECT ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS spelling)
