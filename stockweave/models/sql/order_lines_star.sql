-- uses: described_lines
SELECT order_id, sales_date AS order_date_ist, store_id, city, region, sku_id, category,
       mrp::DOUBLE AS mrp, quantity, amount::DOUBLE AS revenue
FROM described_lines
