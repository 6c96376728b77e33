-- Each record with its own and its header's fields, unquoted, and the header's standard names.
WITH texts AS (
    SELECT line,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT header_line AS line FROM csv_records UNION SELECT record_text FROM csv_records)
)
SELECT c.*, r.fields, h.fields AS raw_names,
       [array_to_string(regexp_extract_all(lower(n), '[a-z0-9]+'), '_') FOR n IN h.fields] AS names
FROM csv_records c
JOIN texts h ON h.line = c.header_line
JOIN texts r ON r.line = c.record_text
