WITH selected AS (
    SELECT store_id, product_variant_id, mh_id, slot
    FROM final_sec_mh_selection,
         unnest([to_primary_mh, to_secondary_mh, to_tertiary_mh, to_quaternary_mh]) WITH ORDINALITY AS s(mh_id, slot)
    WHERE trim(mh_id, ' ') <> ''
), fallen_back AS (
    SELECT b.*, unnest([to_primary_mh, to_secondary_mh, to_tertiary_mh, to_quaternary_mh]) AS mh_id, 99 AS slot
    FROM to_base_table b
    JOIN store_master_live USING (store_id)
    WHERE NOT EXISTS (FROM selected s WHERE s.store_id = b.store_id AND s.product_variant_id = b.product_variant_id)
)
SELECT store_id, product_variant_id, mh_id, min(slot)::INT AS mh_pref_rank,
       if(min(slot) = 99, 'store_master_live', 'final_sec_mh_selection') AS mh_source
FROM (FROM selected UNION ALL FROM fallen_back WHERE trim(mh_id, ' ') <> '')
GROUP BY ALL
