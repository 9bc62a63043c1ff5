-- Each product's five most frequent partners.
-- uses: basket_contents, basket_pairs
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, partner_id))::INT AS rank,
       partner_id, shared AS shared_orders, shared / baskets AS confidence,
       shared / baskets / (partner_baskets / (SELECT count(DISTINCT order_id) FROM basket_contents)) AS lift
FROM basket_pairs
WHERE shared >= 3
QUALIFY rank <= 5
