WITH cells(feed, column_name, text, converted) AS (
    SELECT 'orders', 'order_purchase_timestamp',
        raw.order_purchase_timestamp, order_purchase_timestamp IS NOT NULL FROM typed_orders
    UNION ALL SELECT 'orders', 'order_approved_at',
        raw.order_approved_at, order_approved_at IS NOT NULL FROM typed_orders
    UNION ALL SELECT 'orders', 'order_delivered_carrier_date',
        raw.order_delivered_carrier_date, order_delivered_carrier_date IS NOT NULL FROM typed_orders
    UNION ALL SELECT 'orders', 'order_delivered_customer_date',
        raw.order_delivered_customer_date, order_delivered_customer_date IS NOT NULL FROM typed_orders
    UNION ALL SELECT 'orders', 'order_estimated_delivery_date',
        raw.order_estimated_delivery_date, order_estimated_delivery_date IS NOT NULL FROM typed_orders
    UNION ALL SELECT 'order_items', 'order_item_id',
        raw.order_item_id, order_item_id IS NOT NULL FROM typed_order_items
    UNION ALL SELECT 'order_items', 'price',
        raw.price, price IS NOT NULL FROM typed_order_items
    UNION ALL SELECT 'order_items', 'freight_value',
        raw.freight_value, freight_value IS NOT NULL FROM typed_order_items
    UNION ALL SELECT 'order_payments', 'payment_sequential',
        raw.payment_sequential, payment_sequential IS NOT NULL FROM typed_order_payments
    UNION ALL SELECT 'order_payments', 'payment_installments',
        raw.payment_installments, payment_installments IS NOT NULL FROM typed_order_payments
    UNION ALL SELECT 'order_payments', 'payment_value',
        raw.payment_value, payment_value IS NOT NULL FROM typed_order_payments
    UNION ALL SELECT 'order_reviews', 'review_score',
        raw.review_score, review_score IS NOT NULL FROM typed_order_reviews
    UNION ALL SELECT 'products', 'product_name_lenght',
        raw.product_name_lenght, product_name_lenght IS NOT NULL FROM typed_products
    UNION ALL SELECT 'products', 'product_description_lenght',
        raw.product_description_lenght, product_description_lenght IS NOT NULL FROM typed_products
    UNION ALL SELECT 'products', 'product_photos_qty',
        raw.product_photos_qty, product_photos_qty IS NOT NULL FROM typed_products
    UNION ALL SELECT 'products', 'product_weight_g',
        raw.product_weight_g, product_weight_g IS NOT NULL FROM typed_products
    UNION ALL SELECT 'products', 'product_length_cm',
        raw.product_length_cm, product_length_cm IS NOT NULL FROM typed_products
    UNION ALL SELECT 'products', 'product_height_cm',
        raw.product_height_cm, product_height_cm IS NOT NULL FROM typed_products
    UNION ALL SELECT 'products', 'product_width_cm',
        raw.product_width_cm, product_width_cm IS NOT NULL FROM typed_products
    UNION ALL SELECT 'geolocation', 'geolocation_lat',
        raw.geolocation_lat, geolocation_lat IS NOT NULL FROM typed_geolocation
    UNION ALL SELECT 'geolocation', 'geolocation_lng',
        raw.geolocation_lng, geolocation_lng IS NOT NULL FROM typed_geolocation
), counted AS (
    SELECT *, coalesce(regexp_full_match(text, ' *'), true) AS missing, count(*) AS n FROM cells GROUP BY ALL
)
SELECT feed, column_name, coalesce(sum(n) FILTER (missing), 0)::BIGINT AS missing_values,
    coalesce(sum(n) FILTER (NOT missing AND NOT converted), 0)::BIGINT AS unreadable_values,
    coalesce(sum(n) FILTER (converted), 0)::BIGINT AS converted_values,
    first(text ORDER BY n DESC, text) FILTER (NOT missing AND NOT converted) AS commonest_unreadable
FROM counted
GROUP BY feed, column_name
