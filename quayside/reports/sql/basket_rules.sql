WITH holding AS (SELECT product_id AS id, count(*) AS n FROM basket_members GROUP BY product_id)
SELECT product_id, other_product_id, baskets, baskets / one.n AS confidence,
    confidence / (other.n / (SELECT count(DISTINCT order_id) FROM basket_members)) AS lift
FROM basket_pairs JOIN holding AS one ON one.id = product_id JOIN holding AS other ON other.id = other_product_id
WHERE baskets >= 3
