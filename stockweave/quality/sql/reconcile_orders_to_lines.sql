-- uses: last_sale_lines, unrepeated_lines
SELECT sales_date,
       count(*) FILTER (kept = 'all') AS n_lines,
       coalesce(sum(amount) FILTER (kept = 'all'), 0)::DOUBLE AS line_revenue,
       count(*) FILTER (kept = 'latest') AS latest_lines,
       coalesce(sum(amount) FILTER (kept = 'latest'), 0)::DOUBLE AS latest_revenue,
       count(*) FILTER (kept = 'unrepeated') AS dedup_lines,
       coalesce(sum(amount) FILTER (kept = 'unrepeated'), 0)::DOUBLE AS dedup_revenue
FROM (
    SELECT 'all' AS kept, * FROM staged_lines
    UNION ALL SELECT 'latest', * FROM last_sale_lines
    UNION ALL SELECT 'unrepeated', * FROM unrepeated_lines
)
GROUP BY sales_date
