-- Every single unit of a pool is numbered in picking order.
-- uses: usable_lots, warehouse_pool_usage, winning_products
WITH lots AS (
    SELECT mh_id, product_variant_id, picking_date, sum(available_qty)::BIGINT AS net
    FROM usable_lots
    WHERE expiry_bucket = 'in_30'
    GROUP BY ALL
), numbered AS (
    SELECT lots.*, row_number() OVER (PARTITION BY mh_id, product_variant_id ORDER BY picking_date) AS unit
    FROM lots, range(net)
)
SELECT mh_id, product_variant_id, picking_date, (picking_date - DATE '2026-04-14')::INT AS days_left,
       count(*) AS units, sum(mrp)::DOUBLE AS stock_value
FROM numbered
JOIN warehouse_pool_usage USING (mh_id, product_variant_id)
LEFT JOIN winning_products ON sku_id = product_variant_id
WHERE expiry_bucket = 'in_30' AND unit > allocated_units AND unit <= mh_inventory_qty
GROUP BY ALL
