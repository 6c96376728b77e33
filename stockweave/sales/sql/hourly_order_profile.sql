WITH placed AS (
    SELECT store_id, min(order_ts) + INTERVAL 330 MINUTE AS local_time
    FROM stg_orders
    WHERE store_id IS NOT NULL AND order_id IS NOT NULL AND order_ts IS NOT NULL
    GROUP BY store_id, order_id
), stores AS (
    SELECT store_id, count(DISTINCT local_time::DATE)::INT AS trading_days FROM placed GROUP BY store_id
)
SELECT store_id, hour(local_time)::INT AS hour_of_day, trading_days, count(*) AS total_orders,
       count(*) / trading_days AS avg_orders, list_max(map_values(histogram(local_time::DATE)))::BIGINT AS peak_orders
FROM placed
JOIN stores USING (store_id)
GROUP BY store_id, hour_of_day, trading_days
