-- uses: last_sale_lines
SELECT order_id, order_ts, store_id,
       sum(quantity)::BIGINT AS units_sold,
       sum(amount)::DOUBLE AS total_revenue,
       count(*) AS sku_count,
       order_ts + INTERVAL 330 MINUTE AS order_ts_ist,
       sales_date AS order_date_ist,
       TIMESTAMP '2026-04-15 05:30:00' AS updated_timestamp
FROM last_sale_lines
GROUP BY order_id, order_ts, store_id, sales_date
