WITH records AS (
    SELECT source_file, row_idx, string_split(present_fields, ',') AS present,
           translate(COLUMNS(['date_raw', 'ym', 'year', 'month']), '０１２３４５６７８９', '0123456789')
    FROM {{harmonize_headers}}
), pieces AS (
    SELECT source_file, row_idx,
           CASE WHEN 'date_raw' IN present THEN 'date_raw'
                WHEN 'ym' IN present THEN 'ym'
                WHEN 'year' IN present AND 'month' IN present THEN 'year_month' END AS period_source,
           coalesce(regexp_matches(date_raw, '[0-9]年[0-9]+月'), false) AS is_marked,
           regexp_replace(date_raw, '[^0-9]', '', 'g') AS digits,
           CASE WHEN is_marked THEN regexp_extract(date_raw, '([0-9]+)年([0-9]+)月', 1)
                WHEN length(digits) >= 6 THEN digits[1:4]
                WHEN period_source = 'ym' THEN ym[1:4]
                WHEN period_source = 'year_month' THEN year END AS year_text,
           CASE WHEN is_marked THEN regexp_extract(date_raw, '([0-9]+)年([0-9]+)月', 2)
                WHEN length(digits) >= 6 THEN digits[5:6]
                WHEN period_source = 'ym' THEN ym[5:6]
                WHEN period_source = 'year_month' THEN month END AS month_text
    FROM records
), numbers AS (
    SELECT *,
           try_cast(regexp_extract(trim(year_text, {{white_space}}), '^[0-9]+$') AS INTEGER) AS y,
           try_cast(regexp_extract(trim(month_text, {{white_space}}), '^[0-9]+$') AS INTEGER) AS m
    FROM pieces
)
SELECT source_file, row_idx, period_source,
       CASE WHEN y BETWEEN 1678 AND 2261 AND m BETWEEN 1 AND 12 THEN make_date(y, m, 1) END AS trade_date
FROM (SELECT * REPLACE (CASE WHEN is_marked AND y < 1000 THEN y + 1911 ELSE y END AS y) FROM numbers)
