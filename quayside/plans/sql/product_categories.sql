SELECT sk_product, product_id, min(english_category_name) AS category FROM dim_product GROUP BY ALL
