SELECT one.product_id, other.product_id AS other_product_id, count(*) AS baskets
FROM basket_members AS one JOIN basket_members AS other USING (order_id)
WHERE one.product_id <> other.product_id
GROUP BY ALL
