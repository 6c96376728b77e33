-- Staged order lines with their local day and their value.
SELECT *,
       CAST(order_ts + INTERVAL 330 MINUTE AS DATE) AS sales_date,
       quantity * price AS amount
FROM stg_orders
