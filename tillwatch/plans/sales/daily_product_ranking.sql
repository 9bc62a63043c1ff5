-- Ten places for every day, from each day's full ranking.
-- uses: valid_days, daily_product_sales
WITH ranked AS (
    SELECT day, product_id, sells, row_number() OVER (PARTITION BY day ORDER BY sells DESC, product_id) AS rank
    FROM daily_product_sales JOIN valid_days USING (date)
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM ranked),
places AS (SELECT day, unnest(generate_series(1, 10)) AS rank FROM days)
SELECT strftime(p.day, '%Y%m%d')::BIGINT AS date, p.rank::INT AS rank, coalesce(r.product_id, '') AS product_id,
       coalesce(r.sells, 0) AS sells, earlier.rank AS previous_rank
FROM places p
LEFT JOIN ranked r ON r.day = p.day AND r.rank = p.rank
LEFT JOIN ranked earlier ON earlier.day = p.day - 1 AND earlier.product_id = r.product_id
