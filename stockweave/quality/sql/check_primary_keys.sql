-- uses: live_keys
SELECT *, if(key_value IS NULL, 'null_key', 'repeated_key') AS problem
FROM live_keys
WHERE key_value IS NULL OR n_rows > 1
