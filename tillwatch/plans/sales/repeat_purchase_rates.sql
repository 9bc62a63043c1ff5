-- Each product's buyers, returning buyers and the gaps between their buying days.
-- uses: purchases
WITH gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY user_name, product_id ORDER BY day) AS gap FROM purchases)
SELECT product_id, count(DISTINCT user_name) AS buyers, count(DISTINCT user_name) FILTER (gap > 0) AS repeat_buyers,
       repeat_buyers / buyers AS repeat_rate, avg(gap) AS mean_gap_days, median(gap)::DOUBLE AS median_gap_days
FROM gaps
GROUP BY product_id
