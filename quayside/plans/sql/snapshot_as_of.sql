SELECT as_of, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, valid_from
FROM customer_snapshot
    JOIN (VALUES (TIMESTAMP '2017-12-31 23:59:59'), (TIMESTAMP '2018-06-30 12:00:00'),
        (TIMESTAMP '2019-01-01'), (TIMESTAMP '2021-01-01')) AS instants(as_of)
    ON valid_from <= as_of AND as_of < coalesce(valid_to, TIMESTAMP 'infinity')
