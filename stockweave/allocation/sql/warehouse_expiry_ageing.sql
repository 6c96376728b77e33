-- uses: usable_lots, winning_products
SELECT mh_id,
       CASE WHEN picking_date < DATE '2026-04-14' THEN 'expired'
            WHEN picking_date IS NOT NULL THEN expiry_bucket
            ELSE 'undated' END AS age_band,
       count(DISTINCT product_variant_id) AS n_products,
       sum(available_qty)::BIGINT AS units,
       coalesce(sum(available_qty * mrp), 0)::DOUBLE AS stock_value,
       sum(if(mrp IS NULL, available_qty, 0))::BIGINT AS unpriced_units
FROM usable_lots
LEFT JOIN winning_products ON sku_id = product_variant_id
GROUP BY ALL
