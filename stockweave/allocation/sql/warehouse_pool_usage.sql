-- uses: alloc_rca
SELECT mh_id, product_variant_id, expiry_bucket, p.mh_inventory_qty,
       count(e.reason) AS n_stores,
       coalesce(sum(e.desired_alloc), 0)::BIGINT AS desired_units,
       coalesce(sum(e.final_alloc), 0)::BIGINT AS allocated_units,
       p.mh_inventory_qty - allocated_units AS leftover_units,
       CASE WHEN n_stores = 0 THEN 'unreachable'
            WHEN allocated_units = 0 THEN 'unused'
            WHEN leftover_units > 0 THEN 'partly_used'
            ELSE 'used_up' END AS pool_status
FROM alloc_inv_by_bucket p
LEFT JOIN alloc_rca e USING (mh_id, product_variant_id, expiry_bucket)
GROUP BY mh_id, product_variant_id, expiry_bucket, p.mh_inventory_qty
