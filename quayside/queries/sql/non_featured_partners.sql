SELECT measure, country, partner_rank, reference_amount,
       sum(amount)::DECIMAL(30, 3) AS total_amount, count(*) FILTER (has_rows)::INTEGER AS year_count
FROM {{heading_grid}}
WHERE partner_rank > 10
GROUP BY ALL
