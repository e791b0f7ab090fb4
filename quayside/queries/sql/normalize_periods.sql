SELECT date_raw, trade_date, count(*) AS record_count
FROM {{harmonize_headers}} JOIN {{resolve_period}} USING (source_file, row_idx)
WHERE period_source = 'date_raw'
GROUP BY ALL
