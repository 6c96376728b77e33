-- uses: described_lines
WITH points AS (
    SELECT category, sku_id, ln(sum(amount)::DOUBLE / sum(quantity)) AS x, ln(sum(quantity)) AS y
    FROM described_lines
    WHERE quantity > 0 AND price > 0 AND sku_id IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY category, sku_id, sales_date
), centred AS (
    SELECT category, sku_id, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy
    FROM points
    WINDOW w AS (PARTITION BY sku_id)
)
SELECT category, count(DISTINCT sku_id) AS n_products, count(*) AS n_points,
       if(sum(dx * dx) >= 1e-9, sum(dx * dy) / sum(dx * dx), NULL) AS elasticity
FROM centred
GROUP BY category
