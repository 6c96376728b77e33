-- uses: alloc_pass2_capped
WITH pools AS (
    SELECT *, sum(desired_alloc) OVER (PARTITION BY mh_id, product_variant_id, expiry_bucket) AS asked
    FROM alloc_pass2_capped
)
SELECT store_id, product_variant_id, mh_id, expiry_bucket, desired_alloc,
       if(asked <= mh_inventory_qty, desired_alloc,
          mh_inventory_qty * (asked - mh_demand_before) // asked
          - mh_inventory_qty * (asked - mh_demand_before - desired_alloc) // asked)::BIGINT AS fair_alloc,
       final_alloc AS two_pass_alloc
FROM pools
