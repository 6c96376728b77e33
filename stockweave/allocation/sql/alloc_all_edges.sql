-- uses: alloc_eligibility, alloc_candidate_mh, alloc_inv_by_bucket, alloc_buying_set
SELECT store_id, product_variant_id, mh_id, expiry_bucket,
       base_validation_status, eligible, po_row_cnt, has_open_po, has_closed_po, mh_source, mh_pref_rank,
       if(mh_id IS NULL, NULL, coalesce(bought, 'dead')) AS mh_type,
       mh_inventory_qty, requirement
FROM alloc_eligibility
NATURAL LEFT JOIN ds_requirement
NATURAL LEFT JOIN alloc_candidate_mh
NATURAL LEFT JOIN alloc_inv_by_bucket
NATURAL LEFT JOIN (SELECT *, 'buying' AS bought FROM alloc_buying_set)
