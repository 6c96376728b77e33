-- uses: staged_lines
SELECT sales_date, nullif(upper(trim(promo, ' ')), '') AS promo_code,
       count(DISTINCT order_id) AS total_orders,
       coalesce(sum(quantity), 0)::BIGINT AS total_units,
       coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
       total_revenue / nullif(sum(sum(amount)) OVER (PARTITION BY sales_date), 0)::DOUBLE AS revenue_share
FROM staged_lines
GROUP BY sales_date, promo_code
