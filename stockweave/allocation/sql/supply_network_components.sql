-- uses: alloc_candidate_mh
WITH RECURSIVE links AS (
    SELECT product_variant_id, store_id, mh_id
    FROM alloc_candidate_mh
    SEMI JOIN to_base_table USING (store_id, product_variant_id)
), ties AS (
    SELECT DISTINCT product_variant_id, a.mh_id, b.mh_id AS other_mh
    FROM links a
    JOIN links b USING (product_variant_id, store_id)
), reach AS (
    FROM links
    UNION
    SELECT product_variant_id, store_id, other_mh FROM reach JOIN ties USING (product_variant_id, mh_id)
), stores AS (
    SELECT product_variant_id, store_id, min(mh_id) AS first_mh, count(*) AS n_warehouses FROM reach GROUP BY ALL
)
SELECT product_variant_id, store_id, min(store_id) OVER w AS component_id, count(*) OVER w AS n_stores, n_warehouses
FROM stores
WINDOW w AS (PARTITION BY product_variant_id, first_mh)
