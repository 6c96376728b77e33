-- uses: staged_lines
SELECT sales_date, store_id, sku_id,
       count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_units,
       sum(amount)::DOUBLE AS total_revenue,
       CASE count(*) FILTER (loaded_at >= TIMESTAMP '2026-04-13 00:00:00')
            WHEN count(*) THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END AS change_type
FROM staged_lines
GROUP BY sales_date, store_id, sku_id
