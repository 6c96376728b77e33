-- uses: winning_products
WITH winners AS (
    SELECT DISTINCT ON (sku_id) *
    FROM (FROM sku_master_updates UNION ALL BY NAME FROM winning_products)
    WHERE sku_id IS NOT NULL
    ORDER BY sku_id, exported_at DESC NULLS LAST, update_id DESC
)
SELECT w.sku_id AS id, w.name, w.category, w.mrp::DOUBLE AS mrp, w.pack_size, w.exported_at,
       CASE WHEN s.sku_id IS NULL THEN 'inserted'
            WHEN (w.name, w.category, w.mrp, w.pack_size) IS DISTINCT FROM (s.name, s.category, s.mrp, s.pack_size)
            THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM winners w
LEFT JOIN winning_products s ON s.sku_id = w.sku_id
