WITH pairs AS (
    SELECT b.*,
           (SELECT list(lower(p.validation_status)) FROM po_base_table p
            WHERE p.store_id = b.store_id AND p.product_variant_id = b.product_variant_id) AS statuses
    FROM (SELECT DISTINCT * FROM to_base_table) b
)
SELECT store_id, product_variant_id, len(statuses) AS po_row_cnt,
       if(list_contains(statuses, 'open'), 1, 0) AS has_open_po,
       if(list_contains(statuses, 'closed'), 1, 0) AS has_closed_po,
       if(statuses IS NULL, 'NO_PO_ROW', if(has_open_po, 'OPEN', if(has_closed_po, 'CLOSED', 'OTHER')))
           AS base_validation_status,
       1 - has_open_po AS eligible
FROM pairs
