-- uses: checked_records
SELECT v['store_id']::BIGINT AS store_id, v['name'] AS name, v['city'] AS city, v['region'] AS region,
       v['launched_on']::DATE AS launched_on
FROM checked_records
WHERE feed = 'store_master' AND refused = 0
