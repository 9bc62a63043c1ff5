-- The products that each product can reach over links.
-- uses: basket_contents, basket_pairs
WITH RECURSIVE links AS (
    SELECT product_id, partner_id
    FROM basket_pairs
    WHERE shared >= 5 AND shared * 10 >= baskets + partner_baskets - shared
),
reach AS (
    SELECT product_id, product_id AS reached FROM basket_contents
    UNION SELECT reach.product_id, links.partner_id FROM reach JOIN links ON links.product_id = reach.reached
)
SELECT product_id, min(reached) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE links.product_id = reach.product_id) AS links
FROM reach
GROUP BY product_id
