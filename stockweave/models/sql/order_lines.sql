-- uses: staged_lines
SELECT format('{}__{}', order_id, sku_id) AS id, order_id, store_id, sku_id, quantity,
       price::DOUBLE AS unit_price, promo, sales_date AS order_date_ist
FROM staged_lines
