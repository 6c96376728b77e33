WITH bought AS (
    SELECT order_id, sku_id, count(*) OVER (PARTITION BY sku_id) AS n_baskets
    FROM stg_orders
    WHERE quantity > 0 AND order_id IS NOT NULL AND sku_id IS NOT NULL
    GROUP BY order_id, sku_id
)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS n_both, a.n_baskets AS n_a, b.n_baskets AS n_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM bought) / (a.n_baskets * b.n_baskets) AS lift
FROM bought a
JOIN bought b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.n_baskets, b.n_baskets
HAVING count(*) >= 5
