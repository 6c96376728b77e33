-- uses: alloc_rca, winning_stores
SELECT store_id, city, count(*) AS n_products,
       count(*) FILTER (store_unmet = 0) AS n_filled,
       count(*) FILTER (store_total_allocated = 0) AS n_unserved,
       sum(requirement)::BIGINT AS required_units,
       sum(store_total_allocated)::BIGINT AS allocated_units,
       allocated_units / required_units AS fill_rate
FROM (
    SELECT DISTINCT store_id, product_variant_id, requirement, store_total_allocated, store_unmet
    FROM alloc_rca
    WHERE eligible = 1 AND requirement > 0
)
LEFT JOIN winning_stores USING (store_id)
GROUP BY store_id, city
