-- The winning row of each store id.
SELECT DISTINCT ON (store_id) *
FROM stg_store_master
ORDER BY store_id, name NULLS LAST, city NULLS LAST, region NULLS LAST, launched_on NULLS LAST
