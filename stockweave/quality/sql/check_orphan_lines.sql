SELECT order_id, store_id, sku_id,
       (NOT EXISTS (FROM stg_store_master s WHERE s.store_id = o.store_id))::INT AS missing_store,
       (NOT EXISTS (FROM stg_sku_master p WHERE p.sku_id = o.sku_id))::INT AS missing_sku,
       (quantity * price)::DOUBLE AS revenue
FROM stg_orders o
WHERE missing_store + missing_sku > 0
