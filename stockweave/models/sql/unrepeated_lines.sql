-- The latest line of each order and product.
-- uses: staged_lines
SELECT DISTINCT ON (order_id, sku_id) *
FROM staged_lines
ORDER BY order_id, sku_id, order_ts DESC NULLS FIRST,
         store_id DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST
