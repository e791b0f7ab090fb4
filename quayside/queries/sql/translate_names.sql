WITH cells AS (
    SELECT 'country' AS name_kind, trim(country_raw, {{white_space}}) AS source_name FROM sheet_rows
    UNION ALL
    SELECT 'description', trim(description, {{white_space}}) FROM sheet_rows
)
SELECT name_kind, source_name, coalesce(entry.target_name, source_name) AS target_name,
       entry.target_name IS NOT NULL AS is_translated, count(*) AS cell_count
FROM cells LEFT JOIN {{dictionary}} AS entry USING (name_kind, source_name)
WHERE source_name IS NOT NULL
GROUP BY ALL
