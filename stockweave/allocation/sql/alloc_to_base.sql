SELECT store_id, product_variant_id
FROM to_base_table
GROUP BY ALL
