-- Each edge is compared with every other edge of its pair, as a check on the windows.
-- uses: alloc_input
WITH servable AS (
    SELECT store_id, product_variant_id, mh_id, expiry_bucket, priority_tier, mh_inventory_qty, requirement
    FROM alloc_input
)
SELECT e.*,
       coalesce(sum(o.mh_inventory_qty), 0)::BIGINT AS store_supply_before,
       store_supply_before + e.mh_inventory_qty AS store_supply_cumsum,
       least(e.requirement, store_supply_cumsum) - least(e.requirement, store_supply_before) AS desired_alloc
FROM servable e
LEFT JOIN servable o
       ON o.store_id = e.store_id AND o.product_variant_id = e.product_variant_id
      AND (o.priority_tier, -o.mh_inventory_qty, o.mh_id) < (e.priority_tier, -e.mh_inventory_qty, e.mh_id)
GROUP BY e.store_id, e.product_variant_id, e.mh_id, e.expiry_bucket, e.priority_tier, e.mh_inventory_qty, e.requirement
