SELECT mh_id, product_variant_id
FROM po_base_table
WHERE mh_id IS NOT NULL
GROUP BY ALL
HAVING bool_or(validation_status ILIKE 'closed' AND store_phase ILIKE 'live')
