-- uses: checked_records
SELECT v['snapshot_date']::DATE AS snapshot_date, v['store_id']::BIGINT AS store_id, v['sku_id']::BIGINT AS sku_id,
       v['closing_qty']::BIGINT AS closing_qty
FROM checked_records
WHERE feed = 'inventory_snapshots' AND refused = 0
