WITH full_rows AS (
    SELECT *, trade_year < 2022 AS is_before FROM {{traded_rows}}
    QUALIFY min(months_covered) OVER (PARTITION BY heading, trade_year) >= 12
), headings AS (
    SELECT heading, count(DISTINCT trade_year) FILTER (is_before) AS years_before,
           count(DISTINCT trade_year) FILTER (NOT is_before) AS years_after,
           sum(value_kusd) FILTER (is_before) AS all_before,
           sum(value_kusd) FILTER (NOT is_before) AS all_after
    FROM full_rows
    GROUP BY heading
), countries AS (
    SELECT heading, country, coalesce(sum(value_kusd) FILTER (is_before), 0) AS own_before,
           coalesce(sum(value_kusd) FILTER (NOT is_before), 0) AS own_after
    FROM full_rows
    GROUP BY ALL
)
SELECT heading, country,
       own_before::DOUBLE / years_before AS before_avg_kusd,
       own_after::DOUBLE / years_after AS after_avg_kusd,
       (own_before * 100000)::DOUBLE / nullif(all_before * 1000, 0)::DOUBLE AS before_share_pct,
       (own_after * 100000)::DOUBLE / nullif(all_after * 1000, 0)::DOUBLE AS after_share_pct
FROM countries JOIN headings USING (heading)
WHERE years_before > 0 AND years_after > 0
