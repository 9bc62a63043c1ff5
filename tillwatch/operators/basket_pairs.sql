-- Every two products that share a basket, in both directions, by brute force.
-- uses: basket_contents
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_contents)
SELECT a.product_id, b.product_id AS partner_id, a.baskets, b.baskets AS partner_baskets, count(*) AS shared
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
