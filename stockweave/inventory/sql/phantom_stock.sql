-- uses: demand_days
WITH selling AS (
    SELECT store_id, sku_id, max(snapshot_date) AS last_sale_date, count(*) AS selling_days
    FROM demand_days
    WHERE sold > 0
    GROUP BY ALL
), quiet AS (
    SELECT selling.*, any_value(closing_qty) FILTER (snapshot_date = '2026-04-14') AS closing_qty,
           count(*) FILTER (snapshot_date < last_sale_date) AS quiet_days,
           count(*) FILTER (snapshot_date > last_sale_date) AS silent_days
    FROM selling
    JOIN demand_days USING (store_id, sku_id)
    WHERE sold IS NULL AND closing_qty > 0
    GROUP BY ALL
)
SELECT store_id, sku_id, last_sale_date, closing_qty, silent_days,
       pow((quiet_days + 1) / (quiet_days + selling_days + 2), silent_days) AS chance
FROM quiet
WHERE closing_qty > 0 AND chance < 0.01
