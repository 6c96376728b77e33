-- uses: described_lines
WITH products AS (
    SELECT sku_id, category,
           sum(if(sales_date < '2026-04-08', quantity, 0)) AS u1, sum(if(sales_date < '2026-04-08', amount, 0)) AS r1,
           sum(quantity) - u1 AS u2, sum(amount) - r1 AS r2, u1 > 0 AND u2 > 0 AS in_both
    FROM described_lines
    WHERE sales_date BETWEEN '2026-04-01' AND '2026-04-14' AND price IS NOT NULL
    GROUP BY sku_id, category
)
SELECT category, coalesce(sum(r1), 0)::DOUBLE AS week1_revenue, coalesce(sum(r2), 0)::DOUBLE AS week2_revenue,
       sum(if(in_both, (u2 - u1) * (r1::DOUBLE / u1), 0)) AS volume_effect,
       sum(if(in_both, u2 * (r2::DOUBLE / u2 - r1::DOUBLE / u1), 0)) AS price_effect,
       coalesce(sum(if(in_both, 0, r2 - r1)), 0)::DOUBLE AS range_effect
FROM products
GROUP BY category
