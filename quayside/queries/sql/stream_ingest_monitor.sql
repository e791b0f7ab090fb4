WITH records AS (
    SELECT source_file, trade_date, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day
    FROM extract_rows JOIN {{resolve_period}} USING (source_file, row_idx)
)
SELECT arrival_day, count(DISTINCT source_file) AS file_count, count(*) AS record_count,
       count(*) - count(trade_date) AS undated_count,
       count(*) FILTER (date_diff('month', trade_date, arrival_day) > 24) AS backfill_count,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM records
GROUP BY arrival_day
