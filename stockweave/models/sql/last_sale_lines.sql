-- The latest line of each store and product.
-- uses: staged_lines
SELECT DISTINCT ON (store_id, sku_id) *
FROM staged_lines
ORDER BY store_id, sku_id, order_ts DESC NULLS FIRST,
         order_id DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST
