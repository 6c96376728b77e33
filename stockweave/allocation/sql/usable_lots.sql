-- Sellable warehouse lots, bucketed for a run on 14 April 2026.
SELECT store_id AS mh_id, sku AS product_variant_id,
       if(picking_date <= DATE '2026-04-14' + 30, 'in_30', 'post_30') AS expiry_bucket,
       picking_date, available_qty
FROM expiry_raw_data_summary
WHERE store_type ILIKE 'warehouse' AND (inv_bucket ILIKE 'good' OR inv_bucket ILIKE 'deep')
  AND available_qty IS NOT NULL
