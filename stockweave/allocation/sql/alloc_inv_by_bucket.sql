-- uses: usable_lots
SELECT mh_id, product_variant_id, expiry_bucket, sum(available_qty)::BIGINT AS mh_inventory_qty
FROM usable_lots
GROUP BY ALL
HAVING mh_inventory_qty > 0
