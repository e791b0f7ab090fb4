SELECT measure, trade_year, country AS partner, partner_rank AS display_order,
       if(measure = 'value' AND amount < 1, 1, amount) AS amount, country = 'Taiwan' AS is_watched
FROM {{heading_grid}}
WHERE partner_rank <= 10 AND NOT is_partial
