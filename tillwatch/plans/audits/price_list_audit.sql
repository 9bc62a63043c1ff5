-- Every fault of every listed or sold product.
WITH faults AS (
    SELECT DISTINCT product_id, 'unlisted' AS fault FROM order_lines ANTI JOIN products ON productid = product_id
    UNION ALL SELECT productid, 'no_price' FROM products GROUP BY productid HAVING count(price) = 0
    UNION ALL SELECT DISTINCT productid, 'free_or_negative' FROM products WHERE price <= 0
    UNION ALL SELECT productid, 'repeated_listing' FROM products GROUP BY productid HAVING count(*) > 1
    UNION ALL SELECT productid, 'conflicting_price' FROM products GROUP BY productid HAVING count(DISTINCT price) > 1
)
SELECT *, (SELECT count(*) FROM products WHERE productid = faults.product_id) AS listings,
       (SELECT count(*) FROM order_lines l WHERE l.product_id = faults.product_id) AS line_rows
FROM faults
WHERE product_id IS NOT NULL
