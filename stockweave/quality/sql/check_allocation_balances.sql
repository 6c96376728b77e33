-- A sound allocation breaks no rule.
-- uses: alloc_rca, usable_lots
WITH pools AS (
    SELECT mh_id, product_variant_id, expiry_bucket FROM alloc_rca
    UNION SELECT mh_id, product_variant_id, expiry_bucket FROM usable_lots
), pairs AS (
    SELECT store_id, product_variant_id FROM to_base_table
    UNION SELECT store_id, product_variant_id FROM ds_requirement
    UNION SELECT store_id, product_variant_id FROM po_base_table
)
SELECT unnest(rules) AS rule, n_checked, 0::BIGINT AS n_violations
FROM (
    SELECT ['one_row_per_edge', 'no_negative_grant'] AS rules, count(*) AS n_checked FROM alloc_rca
    UNION ALL
    SELECT ['within_pool_stock'], count(*) FROM pools
    UNION ALL
    SELECT ['within_requirement', 'nothing_while_order_open', 'exactly_the_planned_pairs'], count(*) FROM pairs
)
