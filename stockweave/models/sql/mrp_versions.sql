-- uses: winning_products
WITH exports AS (
    SELECT DISTINCT ON (sku_id, exported_at) sku_id, mrp, exported_at
    FROM sku_master_updates
    WHERE mrp IS NOT NULL
    ORDER BY sku_id, exported_at, update_id DESC
), price_changes AS (
    SELECT *
    FROM (FROM exports UNION ALL SELECT sku_id, mrp, NULL FROM winning_products)
    WHERE sku_id IS NOT NULL AND mrp IS NOT NULL
    QUALIFY mrp IS DISTINCT FROM lag(mrp) OVER (PARTITION BY sku_id ORDER BY exported_at NULLS FIRST)
)
SELECT sku_id, (row_number() OVER w)::INT AS version_no, mrp,
       exported_at AS valid_from, lead(exported_at) OVER w AS valid_to
FROM price_changes
WINDOW w AS (PARTITION BY sku_id ORDER BY exported_at NULLS FIRST)
