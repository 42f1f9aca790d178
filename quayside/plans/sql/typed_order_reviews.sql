-- Every raw row with its conversions applied, and the untouched row as raw.
SELECT delivered.* REPLACE (
    CASE WHEN regexp_full_match(review_score, spelling)
        THEN try_cast(trunc(try_cast(trim(review_score) AS DOUBLE)) AS INTEGER) END AS review_score
), delivered AS raw
FROM raw_order_reviews AS delivered,
    (SELECT ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS spelling)
