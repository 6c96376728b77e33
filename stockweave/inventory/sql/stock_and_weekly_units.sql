-- Every dated count with the units of the seven days before it.
-- uses: closing_inv_snapshot, staged_lines
SELECT c.snapshot_date, c.store_id, c.sku_id, c.closing_qty, coalesce(sum(l.quantity), 0)::BIGINT AS units_7d
FROM closing_inv_snapshot c
LEFT JOIN staged_lines l
       ON l.store_id = c.store_id AND l.sku_id = c.sku_id
      AND l.sales_date < c.snapshot_date AND l.sales_date >= c.snapshot_date - 7
WHERE c.snapshot_date IS NOT NULL
GROUP BY ALL
