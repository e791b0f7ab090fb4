SELECT DISTINCT measure, country, reference_amount, partner_rank AS rank
FROM {{heading_grid}}
WHERE partner_rank <= 10
