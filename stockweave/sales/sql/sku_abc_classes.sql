-- uses: staged_lines
WITH earners AS (
    SELECT sku_id, sum(amount) AS earned
    FROM staged_lines
    WHERE sku_id IS NOT NULL
    GROUP BY sku_id
    HAVING earned > 0
), ranked AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(earned) OVER w AS so_far, sum(earned) OVER () AS overall
    FROM earners
    WINDOW w AS (ORDER BY earned DESC, sku_id)
)
SELECT sku_id, earned::DOUBLE AS revenue, revenue_rank, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (so_far - earned) < 80 * overall THEN 'A'
            WHEN 100 * (so_far - earned) < 95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
