-- uses: stock_and_weekly_units
SELECT store_id, sku_id AS product_variant_id, greatest(closing_qty, 0) AS on_hand, units_7d,
       greatest(units_7d - on_hand, 0) AS requirement
FROM stock_and_weekly_units
WHERE snapshot_date = DATE '2026-04-14' AND COLUMNS(*) IS NOT NULL
