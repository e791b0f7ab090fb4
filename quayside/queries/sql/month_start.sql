WITH cells AS (
    SELECT trim(translate(year, '０１２３４５６７８９', '0123456789'), {{white_space}}) AS year_text,
           trim(translate(month, '０１２３４５６７８９', '0123456789'), {{white_space}}) AS month_text,
           trade_date
    FROM {{harmonize_headers}} JOIN {{resolve_period}} USING (source_file, row_idx)
    WHERE period_source = 'year_month'
)
SELECT if(are_numbers, try_cast(year_text AS INTEGER), NULL) AS year,
       if(are_numbers, try_cast(month_text AS INTEGER), NULL) AS month,
       trade_date, count(*) AS record_count
FROM (SELECT *, year_text SIMILAR TO '[0-9]+' AND month_text SIMILAR TO '[0-9]+' AS are_numbers FROM cells)
GROUP BY ALL
