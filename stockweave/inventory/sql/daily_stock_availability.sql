-- uses: known_stock, winning_stores, winning_products
SELECT snapshot_date, s.city, lower(p.category) AS category,
       count(*) AS n_pairs,
       count(*) FILTER (closing_qty > 0) AS n_in_stock,
       avg((closing_qty > 0)::INT) AS in_stock_rate,
       sum(greatest(closing_qty, 0))::BIGINT AS stock_units,
       coalesce(sum(greatest(closing_qty, 0) * p.mrp), 0)::DOUBLE AS stock_value
FROM known_stock
LEFT JOIN winning_stores s USING (store_id)
LEFT JOIN winning_products p USING (sku_id)
GROUP BY ALL
