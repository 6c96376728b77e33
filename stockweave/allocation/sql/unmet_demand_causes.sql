-- uses: warehouse_pool_usage
WITH short AS (
    SELECT store_id, product_variant_id, store_unmet, eligible, count(mh_id) AS n_candidates,
           coalesce(sum(leftover_units), 0)::BIGINT AS reachable_leftover
    FROM alloc_rca
    LEFT JOIN warehouse_pool_usage USING (mh_id, product_variant_id, expiry_bucket)
    WHERE store_unmet > 0
    GROUP BY ALL
), network AS (
    SELECT product_variant_id, sum(leftover_units)::BIGINT AS units
    FROM warehouse_pool_usage
    WHERE mh_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, product_variant_id, store_unmet, reachable_leftover, coalesce(units, 0) AS network_leftover,
       CASE WHEN eligible = 0 THEN 'open_po'
            WHEN n_candidates = 0 THEN 'no_candidate'
            WHEN reachable_leftover > 0 THEN 'not_respilled'
            WHEN units > 0 THEN 'stock_elsewhere'
            ELSE 'network_shortage' END AS cause
FROM short
LEFT JOIN network USING (product_variant_id)
