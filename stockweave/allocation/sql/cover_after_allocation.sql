-- uses: days_of_cover, alloc_pass2_capped
SELECT c.store_id, c.sku_id, c.closing_qty, c.avg_daily_sales,
       coalesce(sum(a.final_alloc), 0)::BIGINT AS allocated_units,
       c.days_of_cover AS cover_before,
       if(c.avg_daily_sales = 0 OR c.closing_qty IS NULL, 9999, (c.closing_qty + allocated_units) / c.avg_daily_sales)
           AS cover_after
FROM days_of_cover c
LEFT JOIN alloc_pass2_capped a ON a.store_id = c.store_id AND a.product_variant_id = c.sku_id
GROUP BY c.store_id, c.sku_id, c.closing_qty, c.avg_daily_sales, c.days_of_cover
