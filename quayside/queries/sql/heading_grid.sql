-- Under the heading, every supplier in every year, with its rank in the last full year.
WITH years AS (SELECT * FROM {{partial_years}} WHERE heading = '8507'),
amounts AS {{heading_amounts}},
standings AS (
    SELECT heading, measure, country,
           coalesce(sum(amount) FILTER (is_last_full), 0)::DECIMAL(30, 3) AS reference_amount,
           row_number() OVER (PARTITION BY measure ORDER BY reference_amount DESC, country)::INTEGER
               AS partner_rank
    FROM amounts JOIN years USING (trade_year)
    WHERE EXISTS (SELECT 1 FROM years WHERE is_last_full)
    GROUP BY heading, measure, country
)
SELECT measure, country, partner_rank, reference_amount, trade_year, year_label, is_partial,
       amounts.amount IS NOT NULL AS has_rows, coalesce(amounts.amount, 0) AS amount
FROM standings
JOIN years USING (heading)
LEFT JOIN amounts USING (measure, country, trade_year)
