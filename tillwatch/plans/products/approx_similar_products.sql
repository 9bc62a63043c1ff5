-- Every pair of products whose audiences of ten or more have a Jaccard similarity of 0.3.
-- uses: purchases
WITH audiences AS (
    SELECT user_name, product_id, count(*) OVER (PARTITION BY product_id) AS size
    FROM (SELECT DISTINCT user_name, product_id FROM purchases)
    QUALIFY size >= 10
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.user_name = b.user_name AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING count(*) * 10 >= (a.size + b.size - count(*)) * 3
