-- uses: revenue_by_city_category, delivered_orders, ingest_store_master, ingest_sku_master
WITH lines AS (
    FROM stg_orders ANTI JOIN delivered_orders USING (order_id)
    UNION ALL BY NAME FROM delivered_orders WHERE order_id IS NOT NULL
), stores AS (
    SELECT DISTINCT ON (store_id) store_id, city
    FROM (
        FROM stg_store_master ANTI JOIN ingest_store_master USING (store_id)
        UNION ALL BY NAME FROM ingest_store_master
    )
    ORDER BY store_id, name NULLS LAST, city NULLS LAST
), products AS (
    SELECT DISTINCT ON (sku_id) sku_id, category
    FROM (
        FROM stg_sku_master ANTI JOIN ingest_sku_master USING (sku_id)
        UNION ALL BY NAME FROM ingest_sku_master
    )
    ORDER BY sku_id, name NULLS LAST, category NULLS LAST
), merged_orders AS (
    SELECT DISTINCT order_id, order_ts, store_id
    FROM (
        SELECT DISTINCT ON (store_id, sku_id) * FROM lines
        ORDER BY store_id, sku_id, order_ts DESC NULLS FIRST, order_id DESC NULLS LAST
    )
)
SELECT city, category, max(revenue) AS revenue_before, sum(amount)::DOUBLE AS revenue_after
FROM (
    FROM revenue_by_city_category
    UNION ALL BY NAME
    SELECT city, lower(category) AS category, quantity * price AS amount
    FROM merged_orders
    LEFT JOIN stores USING (store_id)
    LEFT JOIN lines USING (order_id)
    LEFT JOIN products USING (sku_id)
)
GROUP BY city, category
