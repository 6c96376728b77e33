-- uses: alloc_rca
SELECT mh_id, store_id, product_variant_id,
       sum(if(expiry_bucket = 'in_30', final_alloc, 0))::BIGINT AS in_30_qty,
       sum(if(expiry_bucket = 'post_30', final_alloc, 0))::BIGINT AS post_30_qty,
       sum(final_alloc)::BIGINT AS transfer_qty,
       run_date
FROM alloc_rca
WHERE final_alloc > 0
GROUP BY ALL
