-- Each record with its problem, if any, and a map from column names to its valid values.
-- uses: record_cells
WITH per_record AS (
    SELECT record_id, bool_or(valid IS NULL) AS has_bad_value, list((name, valid)) AS entries
    FROM record_cells
    GROUP BY record_id
)
SELECT record_id, feed, record_text,
       CASE WHEN len(list_distinct(names)) < len(names) THEN 'header_clash'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN has_bad_value THEN 'bad_value' END AS problem,
       if(problem IN ('header_clash', 'too_many_fields'), 1, 0) AS refused,
       if(refused = 0, map_from_entries(entries), NULL) AS v
FROM split_records
LEFT JOIN per_record USING (record_id)
