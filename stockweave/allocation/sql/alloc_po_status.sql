SELECT store_id, product_variant_id, count(*) AS po_row_cnt,
       (count(*) FILTER (validation_status ILIKE 'open') > 0)::INT AS has_open_po,
       (count(*) FILTER (validation_status ILIKE 'closed') > 0)::INT AS has_closed_po
FROM po_base_table
GROUP BY ALL
