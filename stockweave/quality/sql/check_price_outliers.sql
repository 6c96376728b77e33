WITH prices AS (
    SELECT sku_id, price, count(*) AS n_lines, coalesce(sum(quantity), 0)::BIGINT AS units FROM stg_orders GROUP BY ALL
), usual AS (
    SELECT sku_id, first(price ORDER BY n_lines DESC, price DESC) AS usual FROM prices WHERE price > 0 GROUP BY sku_id
)
SELECT sku_id, price::DOUBLE AS unit_price, n_lines, units, usual::DOUBLE AS usual_price,
       (units * usual - units * price)::DOUBLE AS revenue_gap
FROM prices
JOIN usual USING (sku_id)
WHERE price > 3 * usual OR usual > 3 * price
