-- uses: ingest_inventory_snapshots
SELECT snapshot_date, store_id, sku_id, min(c.closing_qty) AS closing_qty,
       CASE WHEN NOT bool_or(was_stored) THEN 'inserted'
            WHEN min(c.closing_qty) IS DISTINCT FROM min(c.closing_qty) FILTER (was_stored) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM (
    SELECT *, true AS was_stored FROM stg_inventory_snapshots
    UNION ALL SELECT *, false FROM ingest_inventory_snapshots
) c
GROUP BY snapshot_date, store_id, sku_id
