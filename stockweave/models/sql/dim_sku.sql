-- uses: winning_products
SELECT sku_id AS id, name, category, mrp::DOUBLE AS mrp, pack_size,
       TIMESTAMP '2026-04-15 05:30:00' AS updated_timestamp
FROM winning_products
