WITH segments AS (
    SELECT measure, trade_year, year_label, if(partner_rank <= 10, country, 'Others') AS partner,
           least(partner_rank, 11) AS display_order, sum(amount)::DECIMAL(30, 3) AS amount
    FROM {{heading_grid}}
    GROUP BY ALL
)
SELECT *, (sum(amount) OVER bar - amount)::DECIMAL(30, 3) AS stack_lo,
       (sum(amount) OVER bar)::DECIMAL(30, 3) AS stack_hi
FROM segments
WINDOW bar AS (PARTITION BY measure, trade_year ORDER BY display_order)
