-- uses: described_lines
SELECT store_id, category,
       coalesce(sum(quantity) FILTER (sales_date <= DATE '2026-04-07'), 0)::BIGINT AS week1_units,
       coalesce(sum(quantity) FILTER (sales_date > DATE '2026-04-07'), 0)::BIGINT AS week2_units,
       coalesce(sum(amount) FILTER (sales_date <= DATE '2026-04-07'), 0)::DOUBLE AS week1_revenue,
       coalesce(sum(amount) FILTER (sales_date > DATE '2026-04-07'), 0)::DOUBLE AS week2_revenue,
       if(week1_revenue > 0, week2_revenue / week1_revenue, NULL) AS revenue_ratio
FROM described_lines
WHERE sales_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-14'
GROUP BY store_id, category
