-- The catalogue in order of revenue, with cumulative shares and classes.
-- uses: sales_facts
WITH earners AS (SELECT product_id, sum(money) AS earned FROM sales_facts GROUP BY product_id HAVING sum(money) > 0),
ranked AS (
    SELECT *, row_number() OVER best AS rank, sum(earned) OVER best AS so_far, sum(earned) OVER () AS revenue
    FROM earners
    WINDOW best AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, rank, earned::DOUBLE AS money_sum, so_far::DOUBLE / revenue::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - earned) * 100 < revenue * 80 THEN 'A'
            WHEN (so_far - earned) * 100 < revenue * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
