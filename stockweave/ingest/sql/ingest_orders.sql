-- uses: delivered_orders
SELECT * REPLACE (price::DOUBLE AS price) FROM delivered_orders
