-- uses: split_records
SELECT column_name,
       count(*) FILTER (feed = 'orders_week1') AS week1_records,
       count(*) FILTER (feed = 'orders_week2') AS week2_records,
       CASE WHEN week1_records > 0 AND week2_records > 0 THEN 'kept'
            WHEN week2_records > 0 OR column_name = 'promo' THEN 'null_filled'
            ELSE 'dropped' END AS treatment
FROM (
    SELECT feed, unnest(list_distinct(names)) AS column_name
    FROM split_records
    WHERE feed IN ('orders_week1', 'orders_week2')
    UNION ALL SELECT NULL, 'promo'
)
GROUP BY column_name
