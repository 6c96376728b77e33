-- uses: winning_stores
SELECT store_id AS id, name, city, region, launched_on, TIMESTAMP '2026-04-15 05:30:00' AS updated_timestamp
FROM winning_stores
