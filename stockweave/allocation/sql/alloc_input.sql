-- uses: alloc_all_edges
SELECT alloc_all_edges.*, priority_tier
FROM alloc_all_edges
NATURAL JOIN (
    VALUES (1, 'in_30', 'dead'), (2, 'in_30', 'buying'), (3, 'post_30', 'dead'), (4, 'post_30', 'buying')
) AS tiers(priority_tier, expiry_bucket, mh_type)
WHERE eligible = 1 AND requirement > 0
