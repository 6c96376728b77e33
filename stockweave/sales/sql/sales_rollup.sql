-- uses: described_lines
SELECT ['store', 'city', 'region', 'total'][1 + bit_count(grouping(region, city, store_id))] AS rollup_level,
       region, city, store_id,
       count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_units,
       sum(amount)::DOUBLE AS total_revenue
FROM described_lines
GROUP BY ROLLUP (region, city, store_id)
