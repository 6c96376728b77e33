-- uses: described_lines
SELECT city, category, count(*) AS n_lines, sum(amount)::DOUBLE AS revenue
FROM described_lines
GROUP BY city, category
