SELECT md5(product_id) AS sk_product, product_id, product_category_name AS category_name,
    product_category_name_english AS english_category_name,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM silver_products LEFT JOIN silver_category_translation USING (product_category_name)
