-- Staged lines with their store's and product's attributes.
-- uses: staged_lines, winning_stores, winning_products
SELECT l.*, s.city, s.region, lower(p.category) AS category, p.mrp
FROM staged_lines l
LEFT JOIN winning_stores s USING (store_id)
LEFT JOIN winning_products p USING (sku_id)
