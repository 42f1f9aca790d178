WITH RECURSIVE nodes AS (
    SELECT product_id, count(*) AS neighbours, sum(baskets) AS weight, count(*) OVER () AS n
    FROM basket_pairs GROUP BY product_id
), scores(step, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, other_product_id, 0.15::DOUBLE / n + 0.85 * sum(score * baskets / weight)
    FROM scores JOIN nodes USING (product_id) JOIN basket_pairs USING (product_id)
    WHERE step < 20
    GROUP BY step, other_product_id, n
)
SELECT product_id, neighbours, score FROM nodes JOIN scores USING (product_id) WHERE step = 20
