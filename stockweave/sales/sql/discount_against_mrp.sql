-- uses: staged_lines, mrp_versions
SELECT sku_id, count(*) AS n_lines,
       sum(amount)::DOUBLE AS revenue,
       sum(quantity * mrp)::DOUBLE AS mrp_value,
       sum(quantity * (mrp - price))::DOUBLE AS discount,
       count(*) FILTER (price > mrp) AS lines_above_mrp
FROM staged_lines
JOIN mrp_versions USING (sku_id)
WHERE quantity > 0 AND price IS NOT NULL
  AND order_ts >= coalesce(valid_from, TIMESTAMP '-infinity')
  AND order_ts < coalesce(valid_to, TIMESTAMP 'infinity')
GROUP BY sku_id
