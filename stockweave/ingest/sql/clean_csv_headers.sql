-- uses: split_records
SELECT feed, header_line, place::INT AS field_position, raw_names[place] AS raw_name, names[place] AS clean_name,
       (count(*) OVER (PARTITION BY feed, header_line, names[place]) > 1)::INT AS clashes, n_files
FROM (SELECT feed, header_line, raw_names, names, count(DISTINCT file_name) AS n_files FROM split_records GROUP BY ALL),
     generate_series(1, len(names)) AS places(place)
