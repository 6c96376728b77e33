SELECT store_id, mh_id
FROM store_master_live, unnest([to_primary_mh, to_secondary_mh, to_tertiary_mh, to_quaternary_mh]) AS s(mh_id)
WHERE trim(mh_id, ' ') <> ''
GROUP BY ALL
