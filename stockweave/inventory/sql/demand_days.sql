-- uses: staged_lines, known_stock
SELECT *
FROM known_stock
FULL JOIN (
    SELECT sales_date AS snapshot_date, store_id, sku_id, sum(quantity) AS sold
    FROM staged_lines
    WHERE quantity > 0
    GROUP BY ALL
) USING (snapshot_date, store_id, sku_id)
WHERE snapshot_date <= '2026-04-14'
