-- Known stock with that day's units, with and without returns.
-- uses: known_stock, staged_lines
SELECT k.*,
       coalesce(sum(l.quantity), 0) AS net_units,
       coalesce(sum(l.quantity) FILTER (l.quantity > 0), 0) AS gross_units
FROM known_stock k
LEFT JOIN staged_lines l ON l.store_id = k.store_id AND l.sku_id = k.sku_id AND l.sales_date = k.snapshot_date
GROUP BY ALL
