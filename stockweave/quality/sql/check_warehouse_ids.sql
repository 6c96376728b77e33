WITH known AS (
    SELECT DISTINCT store_id AS id FROM expiry_raw_data_summary WHERE store_type ILIKE 'warehouse'
), mentions AS (
    SELECT 'final_sec_mh_selection' AS table_name,
           unnest([to_primary_mh, to_secondary_mh, to_tertiary_mh, to_quaternary_mh]) AS mh_id
    FROM final_sec_mh_selection
    UNION ALL
    SELECT 'store_master_live', unnest([to_primary_mh, to_secondary_mh, to_tertiary_mh, to_quaternary_mh])
    FROM store_master_live
    UNION ALL
    SELECT 'po_base_table', mh_id FROM po_base_table
)
SELECT table_name, mh_id, count(*) AS n_mentions,
       (SELECT id FROM known WHERE upper(trim(id, ' ')) = upper(trim(mh_id, ' ')) ORDER BY length(id), id LIMIT 1)
           AS likely_mh_id
FROM mentions
ANTI JOIN known ON id = mh_id
WHERE trim(mh_id, ' ') <> ''
GROUP BY table_name, mh_id
