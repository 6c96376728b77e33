-- uses: alloc_rca, warehouse_pool_usage
WITH short AS (
    SELECT DISTINCT ON (store_id, product_variant_id) *
    FROM alloc_rca
    WHERE eligible = 1 AND store_unmet > 0 AND mh_id IS NOT NULL
    ORDER BY mh_type, mh_pref_rank, mh_id
), leftovers AS (
    SELECT mh_id, product_variant_id, sum(leftover_units) AS leftover FROM warehouse_pool_usage GROUP BY ALL
)
SELECT mh_id, product_variant_id, mh_type, count(*) AS n_stores, sum(store_unmet)::BIGINT AS unmet_units,
       coalesce(max(leftover), 0)::BIGINT AS leftover_units, greatest(unmet_units - leftover_units, 0) AS purchase_qty
FROM short
LEFT JOIN leftovers USING (mh_id, product_variant_id)
GROUP BY mh_id, product_variant_id, mh_type
