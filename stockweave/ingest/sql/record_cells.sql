-- One row per field that holds a value, with that value in its column's type.
-- uses: split_records
WITH cells AS (
    SELECT record_id, unnest(names) AS name, unnest(fields) AS cell FROM split_records
)
SELECT record_id, name, cell, trim(cell, ' ') AS bare,
       CASE WHEN name IN ('order_id', 'store_id', 'sku_id', 'quantity', 'closing_qty')
            THEN if(bare ~ '^[+-]?\d+(\.0)?$', TRY_CAST(split_part(bare, '.', 1) AS BIGINT), NULL)::VARCHAR
            WHEN name = 'pack_size'
            THEN if(bare ~ '^[+-]?\d+(\.0)?$', TRY_CAST(split_part(bare, '.', 1) AS INT), NULL)::VARCHAR
            WHEN name IN ('price', 'mrp')
            THEN if(bare ~ '^[+-]?(\d+\.?\d*|\.\d+)$', TRY_CAST(bare AS DECIMAL(12, 2)), NULL)::VARCHAR
            WHEN name IN ('snapshot_date', 'launched_on')
            THEN if(bare ~ '^\d{4}-\d\d-\d\d$', TRY_CAST(bare AS DATE), NULL)::VARCHAR
            WHEN name = 'order_ts'
            THEN if(bare ~ '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d$', TRY_CAST(bare AS TIMESTAMP), NULL)::VARCHAR
            ELSE cell END AS valid
FROM cells
WHERE name IS NOT NULL
  AND cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#NA',
                   '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
