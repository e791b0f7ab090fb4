SELECT *, trade_year || if(is_partial, '*', '') AS year_label,
       trade_year IS NOT DISTINCT FROM max(trade_year) FILTER (NOT is_partial) OVER (PARTITION BY heading)
           AS is_last_full
FROM (
    SELECT heading, trade_year, min(months_covered) AS min_months, max(months_covered) AS max_months,
           min(months_covered) < 12 AS is_partial
    FROM {{traded_rows}}
    GROUP BY ALL
)
