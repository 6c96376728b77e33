-- uses: alloc_rca
WITH grants AS (
    SELECT a.*, coalesce(smallest, 1) AS case_size, final_alloc // case_size AS whole,
           2 * (final_alloc % case_size) >= case_size AS asks
    FROM alloc_rca a
    LEFT JOIN (
        SELECT mh_id, product_variant_id, min(case_size) AS smallest FROM warehouse_case_sizes WHERE case_size > 0 GROUP BY ALL
    ) USING (mh_id, product_variant_id)
    WHERE final_alloc > 0
), queued AS (
    SELECT *, mh_inventory_qty // case_size - sum(whole) OVER (PARTITION BY mh_id, product_variant_id, expiry_bucket) AS spare,
           row_number() OVER (PARTITION BY mh_id, product_variant_id, expiry_bucket, asks ORDER BY requirement DESC, store_id) AS turn
    FROM grants
)
SELECT mh_id, product_variant_id, expiry_bucket, store_id, final_alloc, case_size,
       whole + if(asks AND turn <= spare, 1, 0) AS n_cases, n_cases * case_size AS transfer_qty
FROM queued
