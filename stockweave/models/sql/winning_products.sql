-- The winning row of each product id.
SELECT DISTINCT ON (sku_id) *
FROM stg_sku_master
ORDER BY sku_id, name NULLS LAST, category NULLS LAST, mrp NULLS LAST, pack_size NULLS LAST
