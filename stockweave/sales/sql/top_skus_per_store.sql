SELECT store_id, sku_id, sum(quantity)::BIGINT AS total_units,
       (dense_rank() OVER (PARTITION BY store_id ORDER BY sum(quantity) DESC NULLS FIRST))::INT AS sales_rank
FROM stg_orders
GROUP BY store_id, sku_id
QUALIFY sales_rank <= 3
