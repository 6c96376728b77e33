-- Every expected date is listed, and the missing ones are grouped into runs.
WITH expected AS (
    SELECT store_id, sku_id,
           unnest(generate_series(min(snapshot_date), DATE '2026-04-14', INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM stg_inventory_snapshots
    WHERE store_id IS NOT NULL AND sku_id IS NOT NULL
    GROUP BY store_id, sku_id
), missing AS (
    SELECT *, snapshot_date - (row_number() OVER (PARTITION BY store_id, sku_id ORDER BY snapshot_date))::INT AS run
    FROM expected
    ANTI JOIN stg_inventory_snapshots USING (store_id, sku_id, snapshot_date)
)
SELECT store_id, sku_id, min(snapshot_date) AS gap_start, max(snapshot_date) AS gap_end, count(*)::INT AS missing_days
FROM missing
GROUP BY store_id, sku_id, run
