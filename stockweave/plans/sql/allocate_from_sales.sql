-- uses: requirement_from_sales as ds_requirement, alloc_rca
SELECT store_id, product_variant_id, mh_id, expiry_bucket, requirement, desired_alloc, final_alloc, store_unmet, reason
FROM alloc_rca
