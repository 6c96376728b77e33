-- uses: alloc_rca
SELECT mh_id, priority_tier, reason, count(*) AS n_rows,
       count(DISTINCT store_id) AS n_stores, count(DISTINCT product_variant_id) AS n_products,
       sum(desired_alloc)::BIGINT AS desired_units, sum(final_alloc)::BIGINT AS allocated_units
FROM alloc_rca
GROUP BY ALL
