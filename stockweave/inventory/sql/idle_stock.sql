-- uses: known_stock, staged_lines, winning_products
SELECT k.store_id, k.sku_id, k.closing_qty, max(l.sales_date) AS last_sale_date,
       (k.closing_qty * p.mrp)::DOUBLE AS stock_value
FROM known_stock k
LEFT JOIN winning_products p ON p.sku_id = k.sku_id
LEFT JOIN staged_lines l
       ON l.store_id = k.store_id AND l.sku_id = k.sku_id AND l.quantity > 0 AND l.sales_date <= k.snapshot_date
WHERE k.snapshot_date = DATE '2026-04-14' AND k.closing_qty > 0
GROUP BY ALL
HAVING count(*) FILTER (l.sales_date >= DATE '2026-04-07') = 0
