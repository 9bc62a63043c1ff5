-- The price list with one row per product.
SELECT productid AS product_id, count(*) AS listings, coalesce(sum(p.price), 0)::DOUBLE AS price,
       min(p.price)::DOUBLE AS lowest_price
FROM products p
WHERE productid IS NOT NULL
GROUP BY productid
