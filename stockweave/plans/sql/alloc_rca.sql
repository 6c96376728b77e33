-- uses: alloc_pass2_capped
WITH edges AS (
    SELECT * REPLACE (coalesce(desired_alloc, 0) AS desired_alloc, coalesce(final_alloc, 0) AS final_alloc)
    FROM alloc_all_edges
    NATURAL LEFT JOIN (FROM alloc_pass1_desired NATURAL JOIN alloc_pass2_capped)
), received AS (
    SELECT store_id, product_variant_id, sum(final_alloc)::BIGINT AS units FROM alloc_pass2_capped GROUP BY ALL
)
SELECT store_id, product_variant_id, base_validation_status, eligible, po_row_cnt, has_open_po, has_closed_po,
       mh_id, mh_source, mh_pref_rank, mh_type, expiry_bucket, mh_inventory_qty, requirement, priority_tier,
       store_supply_before, store_supply_cumsum, desired_alloc, mh_demand_before, mh_remaining_before, final_alloc,
       coalesce(units, 0) AS store_total_allocated,
       if(requirement > 0, requirement - store_total_allocated, 0) AS store_unmet,
       CASE WHEN final_alloc > 0 THEN if(final_alloc = desired_alloc, 'ALLOCATED', 'ALLOCATED_SUPPLY_CAPPED')
            WHEN desired_alloc > 0 THEN 'SUPPLY_EXHAUSTED_BY_OTHER_STORES'
            WHEN priority_tier IS NOT NULL THEN 'REQ_MET_BY_HIGHER_PRIORITY_MH'
            WHEN eligible = 0 THEN 'SKIP_PO_OPEN'
            WHEN expiry_bucket IS NOT NULL THEN 'NO_REQUIREMENT'
            ELSE if(mh_id IS NULL, 'NO_CANDIDATE_MH', 'NO_INVENTORY_IN_MH') END AS reason,
       DATE '2026-04-14' AS run_date
FROM edges
NATURAL LEFT JOIN received
