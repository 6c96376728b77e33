-- uses: orders_latest_per_store_sku, described_lines
SELECT s.city, l.category, sum(l.amount)::DOUBLE AS revenue
FROM orders_latest_per_store_sku o
LEFT JOIN winning_stores s USING (store_id)
LEFT JOIN described_lines l USING (order_id)
GROUP BY s.city, l.category
