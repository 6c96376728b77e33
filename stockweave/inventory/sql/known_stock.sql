-- The lowest complete count of each day, store and product.
SELECT snapshot_date, store_id, sku_id, min(closing_qty) AS closing_qty
FROM stg_inventory_snapshots
WHERE COLUMNS(*) IS NOT NULL
GROUP BY snapshot_date, store_id, sku_id
