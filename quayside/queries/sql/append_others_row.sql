SELECT measure, trade_year, if(partner_rank <= 10, country, 'Others') AS partner,
       least(partner_rank, 11) AS display_order, sum(amount)::DECIMAL(30, 3) AS amount
FROM {{heading_grid}}
WHERE has_rows
GROUP BY ALL
