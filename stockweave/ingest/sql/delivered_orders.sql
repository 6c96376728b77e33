-- uses: checked_records
SELECT v['order_id']::BIGINT AS order_id, v['order_ts']::TIMESTAMP AS order_ts, v['store_id']::BIGINT AS store_id,
       v['sku_id']::BIGINT AS sku_id, v['quantity']::BIGINT AS quantity, v['price']::DECIMAL(12, 2) AS price,
       v['promo'] AS promo
FROM checked_records
WHERE feed IN ('orders_week1', 'orders_week2') AND refused = 0
