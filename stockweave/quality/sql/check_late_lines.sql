-- uses: staged_lines
SELECT sales_date, store_id, count(*) AS n_lines,
       count(*) FILTER (delay > 3600) AS late_lines,
       coalesce(sum(amount) FILTER (delay > 3600), 0)::DOUBLE AS late_revenue,
       max(delay) AS max_delay_seconds
FROM (SELECT *, floor((epoch_us(loaded_at) - epoch_us(order_ts)) / 1e6)::BIGINT AS delay FROM staged_lines)
WHERE order_ts IS NOT NULL
GROUP BY ALL
