-- uses: demand_days
WITH demand AS (
    SELECT store_id, sku_id, count(*) AS in_days, avg(coalesce(sold, 0)) AS mean_units,
           stddev_samp(coalesce(sold, 0)) AS stddev_units
    FROM demand_days
    WHERE closing_qty > 0
    GROUP BY ALL
)
SELECT store_id, sku_id, closing_qty, in_days, mean_units, stddev_units,
       1.6448536269514722 * sqrt(2) * stddev_units AS safety_stock, 2 * mean_units + safety_stock AS reorder_point,
       if(closing_qty < reorder_point, 1, 0) AS reorder_now
FROM demand
LEFT JOIN (FROM known_stock WHERE snapshot_date = '2026-04-14') USING (store_id, sku_id)
WHERE in_days >= 2
