-- One row per cell of every raw feed.
SELECT 'customers' AS feed, * FROM raw_customers
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_at))))
UNION ALL
SELECT 'orders' AS feed, * FROM raw_orders
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_at))))
UNION ALL
SELECT 'order_items' AS feed, * FROM raw_order_items
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_at))))
UNION ALL
SELECT 'order_payments' AS feed, * FROM raw_order_payments
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_at))))
UNION ALL
SELECT 'order_reviews' AS feed, * FROM raw_order_reviews
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_at))))
UNION ALL
SELECT 'products' AS feed, * FROM raw_products
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_at))))
UNION ALL
SELECT 'sellers' AS feed, * FROM raw_sellers
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_at))))
UNION ALL
SELECT 'geolocation' AS feed, * FROM raw_geolocation
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_at))))
UNION ALL
SELECT 'category_translation' AS feed, * FROM raw_category_translation
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_at))))
