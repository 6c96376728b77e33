-- Every key value of the five live tables with its number of rows.
-- uses: dim_store, dim_sku, closing_inv_snapshot, order_lines, orders_latest_per_store_sku
SELECT table_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'dim_store' AS table_name, id::VARCHAR AS key_value FROM dim_store
    UNION ALL SELECT 'dim_sku', id::VARCHAR FROM dim_sku
    UNION ALL SELECT 'closing_inv_snapshot', id FROM closing_inv_snapshot
    UNION ALL SELECT 'order_lines', id FROM order_lines
    UNION ALL SELECT 'orders', order_id::VARCHAR FROM orders_latest_per_store_sku
)
GROUP BY ALL
