-- uses: counted_days
SELECT store_id, sku_id,
       count(*) FILTER (closing_qty > 0) AS in_days,
       count(*) FILTER (closing_qty <= 0) AS out_days,
       sum(if(closing_qty > 0, gross_units, 0))::BIGINT AS in_units,
       sum(if(closing_qty <= 0, gross_units, 0))::BIGINT AS out_units,
       if(in_days = 0, NULL, greatest(in_units * out_days // greatest(in_days, 1) - out_units, 0)) AS lost_units
FROM counted_days
GROUP BY store_id, sku_id
HAVING out_days > 0
