-- uses: checked_records
SELECT v['sku_id']::BIGINT AS sku_id, v['name'] AS name, v['category'] AS category, v['mrp']::DOUBLE AS mrp,
       v['pack_size']::INT AS pack_size
FROM checked_records
WHERE feed = 'sku_master' AND refused = 0
