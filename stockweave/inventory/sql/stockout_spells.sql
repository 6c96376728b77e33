-- uses: known_stock
WITH days_out AS (
    SELECT k.*, y.closing_qty AS qty_before, t.closing_qty AS qty_after
    FROM known_stock k
    LEFT JOIN known_stock y ON (y.store_id, y.sku_id, y.snapshot_date + 1) = (k.store_id, k.sku_id, k.snapshot_date)
    LEFT JOIN known_stock t ON (t.store_id, t.sku_id, t.snapshot_date - 1) = (k.store_id, k.sku_id, k.snapshot_date)
    WHERE k.closing_qty <= 0
)
SELECT s.store_id, s.sku_id, s.snapshot_date AS spell_start, e.snapshot_date AS spell_end,
       (e.snapshot_date - s.snapshot_date + 1)::INT AS days_out, (e.qty_after IS NOT NULL)::INT AS restocked
FROM (FROM days_out WHERE coalesce(qty_before, 1) > 0) s
ASOF JOIN (FROM days_out WHERE coalesce(qty_after, 1) > 0) e
       ON e.store_id = s.store_id AND e.sku_id = s.sku_id AND s.snapshot_date <= e.snapshot_date
