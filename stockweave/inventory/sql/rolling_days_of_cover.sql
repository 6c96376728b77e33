-- uses: stock_and_weekly_units
SELECT snapshot_date, store_id, sku_id, closing_qty, units_7d / 7 AS avg_daily_sales,
       if(units_7d = 0 OR closing_qty IS NULL, 9999, closing_qty / (units_7d / 7)) AS days_of_cover
FROM stock_and_weekly_units
