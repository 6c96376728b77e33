-- Stores and lots each cover a range of their pool's units; a pick is where two ranges overlap.
-- uses: alloc_rca, usable_lots
WITH takers AS (
    SELECT *, sum(final_alloc) OVER (
        PARTITION BY mh_id, product_variant_id, expiry_bucket ORDER BY requirement DESC, store_id) AS taken_to
    FROM alloc_rca
    WHERE final_alloc > 0
), lots AS (
    SELECT mh_id, product_variant_id, expiry_bucket, picking_date, sum(available_qty) AS net,
           sum(sum(available_qty)) OVER (
               PARTITION BY mh_id, product_variant_id, expiry_bucket ORDER BY picking_date NULLS LAST) AS held_to
    FROM usable_lots
    GROUP BY mh_id, product_variant_id, expiry_bucket, picking_date
    HAVING net > 0
)
SELECT mh_id, product_variant_id, expiry_bucket, store_id, picking_date,
       (least(taken_to, held_to) - greatest(taken_to - final_alloc, held_to - net))::BIGINT AS pick_qty
FROM takers
JOIN lots USING (mh_id, product_variant_id, expiry_bucket)
WHERE pick_qty > 0
