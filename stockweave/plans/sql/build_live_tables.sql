-- uses: live_keys
SELECT table_name,
       coalesce(sum(k.n_rows), 0)::BIGINT AS n_rows,
       count(key_value) AS n_keys,
       coalesce(sum(k.n_rows) FILTER (key_value IS NULL), 0)::BIGINT AS n_null_keys,
       count(key_value) FILTER (k.n_rows > 1) AS n_repeated_keys
FROM unnest(['closing_inv_snapshot', 'orders', 'order_lines', 'dim_sku', 'dim_store']) AS t(table_name)
LEFT JOIN live_keys k USING (table_name)
GROUP BY table_name
