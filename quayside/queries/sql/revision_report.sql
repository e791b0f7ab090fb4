WITH versions AS (
    SELECT * FROM {{figure_records}}
    QUALIFY row_idx = max(row_idx) OVER (
        PARTITION BY trade_date, direction, tariff_code, country, source_file
    )
)
SELECT trade_date, direction, tariff_code, country,
       count(*) AS file_count, count(DISTINCT value_kusd) AS value_count,
       first(value_kusd ORDER BY arrived_at, source_file) AS first_kusd,
       last(value_kusd ORDER BY arrived_at, source_file) AS latest_kusd,
       (latest_kusd - first_kusd)::DECIMAL(30, 3) AS change_kusd,
       last(source_file ORDER BY arrived_at, source_file) AS latest_file
FROM versions
GROUP BY trade_date, direction, tariff_code, country
HAVING value_count > 1
