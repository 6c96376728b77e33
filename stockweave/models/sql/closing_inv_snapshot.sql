SELECT format('{}__{}__{}', strftime(snapshot_date, '%Y-%m-%d'), store_id, sku_id) AS id,
       store_id, sku_id, snapshot_date,
       min(closing_qty) AS closing_qty,
       TIMESTAMP '2026-04-15 05:30:00' AS updated_timestamp
FROM stg_inventory_snapshots
GROUP BY store_id, sku_id, snapshot_date
