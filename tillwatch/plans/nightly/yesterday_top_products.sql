-- The podium of the day before the trial run date.
-- uses: podium_history
SELECT date,
       coalesce(first_product, '') AS first_product, coalesce(first_sells, 0) AS first_sells,
       coalesce(second_product, '') AS second_product, coalesce(second_sells, 0) AS second_sells,
       coalesce(third_product, '') AS third_product, coalesce(third_sells, 0) AS third_sells
FROM (SELECT 20240313::BIGINT AS date) LEFT JOIN podium_history USING (date)
