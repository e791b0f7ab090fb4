WITH arrived AS (
    SELECT accepted.* EXCLUDE (source_file, row_idx),
           year(make_timestamp(epoch_us(arrived_at))) AS arrived_in
    FROM {{conform_schema}} AS accepted JOIN extract_rows USING (source_file, row_idx)
), offered AS (
    SELECT *, 1 AS offered_in, 'history' AS step FROM monthly_trade
    UNION ALL BY NAME
    SELECT * EXCLUDE arrived_in, 1 + dense_rank() OVER (ORDER BY arrived_in) AS offered_in,
           'arrivals of ' || arrived_in AS step
    FROM arrived
), firsts AS (
    SELECT * EXCLUDE (offered_in, step),
           min(offered_in)::INTEGER AS fact_version, arg_min(step, offered_in) AS label
    FROM offered GROUP BY ALL
), steps AS (
    SELECT trade_date, direction, fact_version, label, count(*) AS added,
           sum(value_kusd)::DECIMAL(30, 3) AS change_kusd,
           sum(if(is_focus, value_kusd, 0)) AS focus_change
    FROM firsts GROUP BY ALL
), totals AS (
    SELECT *, (row_number() OVER so_far - 1)::INTEGER AS revision,
           (sum(added) OVER so_far)::BIGINT AS row_count,
           (sum(change_kusd) OVER so_far)::DECIMAL(30, 3) AS value_kusd,
           (sum(focus_change) OVER so_far)::DECIMAL(30, 3) AS focus_kusd,
           first_value(change_kusd) OVER so_far AS first_kusd
    FROM steps
    WINDOW so_far AS (PARTITION BY trade_date, direction ORDER BY fact_version)
)
SELECT trade_date, direction, revision, fact_version, label, row_count, value_kusd,
       (focus_kusd * 100000)::DOUBLE / nullif(value_kusd * 1000, 0)::DOUBLE AS focus_pct,
       change_kusd,
       ((value_kusd - first_kusd) * 100000)::DOUBLE
           / nullif(abs(first_kusd) * 1000, 0)::DOUBLE AS since_first_pct
FROM totals
