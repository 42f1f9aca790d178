-- Every raw row with its conversions applied, and the untouched row as raw.
SELECT delivered.* REPLACE (
    CASE WHEN regexp_full_match(order_purchase_timestamp, spelling)
        AND trim(order_purchase_timestamp) NOT LIKE '0000%'
        THEN try_cast(trim(order_purchase_timestamp) AS TIMESTAMP) END AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(order_approved_at, spelling)
        AND trim(order_approved_at) NOT LIKE '0000%'
        THEN try_cast(trim(order_approved_at) AS TIMESTAMP) END AS order_approved_at,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, spelling)
        AND trim(order_delivered_carrier_date) NOT LIKE '0000%'
        THEN try_cast(trim(order_delivered_carrier_date) AS TIMESTAMP) END AS order_delivered_carrier_date,
    CASE WHEN regexp_full_match(order_delivered_customer_date, spelling)
        AND trim(order_delivered_customer_date) NOT LIKE '0000%'
        THEN try_cast(trim(order_delivered_customer_date) AS TIMESTAMP) END AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, spelling)
        AND trim(order_estimated_delivery_date) NOT LIKE '0000%'
        THEN try_cast(trim(order_estimated_delivery_date) AS TIMESTAMP) END AS order_estimated_delivery_date
), delivered AS raw
FROM raw_orders AS delivered,
    (SELECT ' *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *' AS spelling)
