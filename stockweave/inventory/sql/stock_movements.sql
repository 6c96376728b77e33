-- uses: counted_days
SELECT d.snapshot_date, d.store_id, count(*) AS n_products,
       sum(d.net_units)::BIGINT AS sold_units,
       sum(greatest(d.closing_qty - y.closing_qty + d.net_units, 0))::BIGINT AS received_units,
       sum(greatest(y.closing_qty - d.closing_qty - d.net_units, 0))::BIGINT AS missing_units
FROM counted_days d
JOIN known_stock y ON y.store_id = d.store_id AND y.sku_id = d.sku_id AND y.snapshot_date = d.snapshot_date - 1
GROUP BY ALL
