-- Each edge is compared with every other edge of its pool, as a check on the windows.
-- uses: alloc_pass1_desired
SELECT e.store_id, e.product_variant_id, e.mh_id, e.expiry_bucket, e.mh_inventory_qty, e.desired_alloc,
       coalesce(sum(o.desired_alloc), 0)::BIGINT AS mh_demand_before,
       e.mh_inventory_qty - least(e.mh_inventory_qty, mh_demand_before) AS mh_remaining_before,
       least(e.desired_alloc, mh_remaining_before) AS final_alloc
FROM alloc_pass1_desired e
LEFT JOIN alloc_pass1_desired o
       ON o.mh_id = e.mh_id AND o.product_variant_id = e.product_variant_id AND o.expiry_bucket = e.expiry_bucket
      AND (-o.requirement, o.store_id) < (-e.requirement, e.store_id)
GROUP BY e.store_id, e.product_variant_id, e.mh_id, e.expiry_bucket, e.mh_inventory_qty, e.desired_alloc
