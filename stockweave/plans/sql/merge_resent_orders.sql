-- uses: order_lines, delivered_orders
SELECT l.*, 'staging' AS origin
FROM order_lines l
ANTI JOIN delivered_orders USING (order_id)
UNION ALL
SELECT format('{}__{}', order_id, sku_id), order_id, store_id, sku_id, quantity, price::DOUBLE, promo,
       CAST(order_ts + INTERVAL 330 MINUTE AS DATE), 'delivery'
FROM delivered_orders
WHERE order_id IS NOT NULL
