-- uses: alloc_to_base, alloc_cand_primary, alloc_store_master_mh
SELECT store_id, product_variant_id, mh_id, 99 AS mh_pref_rank, 'store_master_live' AS mh_source
FROM alloc_to_base b
JOIN alloc_store_master_mh USING (store_id)
WHERE NOT EXISTS (
    FROM alloc_cand_primary s WHERE s.store_id = b.store_id AND s.product_variant_id = b.product_variant_id
)
