-- Every single unit is numbered on both sides, and equal numbers are matched.
-- uses: requirement_from_sales, winning_stores
WITH positions AS (
    SELECT lower(trim(city, ' ')) AS city, product_variant_id AS sku_id, store_id,
           ceil(greatest(units_7d, 0) * 3 / 7)::BIGINT - on_hand AS need, on_hand - 2 * greatest(units_7d, 0) AS surplus
    FROM requirement_from_sales
    JOIN winning_stores USING (store_id)
    WHERE trim(city, ' ') <> ''
), wanted AS (
    SELECT city, sku_id, store_id AS to_store_id,
           row_number() OVER (PARTITION BY city, sku_id ORDER BY need DESC, store_id) AS unit
    FROM positions, range(need)
), spare AS (
    SELECT city, sku_id, store_id AS from_store_id,
           row_number() OVER (PARTITION BY city, sku_id ORDER BY surplus DESC, store_id) AS unit
    FROM positions, range(surplus)
)
SELECT city, sku_id, from_store_id, to_store_id, count(*) AS units
FROM wanted
JOIN spare USING (city, sku_id, unit)
GROUP BY ALL
