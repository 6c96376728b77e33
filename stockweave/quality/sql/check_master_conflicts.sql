WITH cells AS (
    SELECT 'stg_store_master' AS table_name, store_id AS id,
           unnest(['name', 'city', 'region', 'launched_on']) AS column_name,
           unnest([name, city, region, launched_on::VARCHAR]) AS cell
    FROM stg_store_master
    UNION ALL
    SELECT 'stg_sku_master', sku_id,
           unnest(['name', 'category', 'mrp', 'pack_size']),
           unnest([name, category, mrp::VARCHAR, pack_size::VARCHAR])
    FROM stg_sku_master
)
SELECT table_name, id, column_name, count(*) AS n_rows, count(DISTINCT cell) + bool_or(cell IS NULL)::INT AS n_values
FROM cells
WHERE id IS NOT NULL
GROUP BY ALL
HAVING n_values > 1
