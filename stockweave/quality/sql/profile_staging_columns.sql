WITH cells AS (
    SELECT 'stg_orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_store_master', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_store_master) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_sku_master', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_sku_master) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_inventory_snapshots', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_inventory_snapshots)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_nulls,
       count(DISTINCT cell) AS n_distinct
FROM cells
GROUP BY ALL
