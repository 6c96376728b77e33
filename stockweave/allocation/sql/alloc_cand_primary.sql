SELECT store_id, product_variant_id, mh_id, slot::INT AS mh_pref_rank, 'final_sec_mh_selection' AS mh_source
FROM final_sec_mh_selection,
     unnest([to_primary_mh, to_secondary_mh, to_tertiary_mh, to_quaternary_mh]) WITH ORDINALITY AS s(mh_id, slot)
WHERE trim(mh_id, ' ') <> ''
