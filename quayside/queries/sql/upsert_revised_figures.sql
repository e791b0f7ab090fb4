SELECT * EXCLUDE (arrived_at)
FROM {{figure_records}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY trade_date, direction, tariff_code, country
    ORDER BY arrived_at DESC, source_file DESC, row_idx DESC
)
