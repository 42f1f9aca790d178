-- Typed products with the names of the drop rules that they break.
SELECT *, concat_ws(',',
    CASE WHEN product_height_cm <= 0 THEN 'height_valid' END,
    CASE WHEN product_length_cm <= 0 THEN 'length_valid' END,
    CASE WHEN product_id IS NULL THEN 'product_id_not_null' END,
    CASE WHEN product_weight_g <= 0 THEN 'weight_valid' END,
    CASE WHEN product_width_cm <= 0 THEN 'width_valid' END) AS failed_rules
FROM typed_products
