WITH known_cells AS (
    SELECT source_file, row_idx, position, field_name, cell.cell_text
    FROM (
        SELECT source_file, row_idx, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position
        FROM extract_rows
    )
    JOIN header_aliases ON header_aliases.header_text = trim(cell.header_text, {{white_space}})
), fields AS (
    SELECT source_file, row_idx, field_name, count(*) AS headers,
           first(cell_text ORDER BY position) AS cell_text
    FROM known_cells
    GROUP BY ALL
)
SELECT source_file, row_idx,
       max(cell_text) FILTER (field_name = 'direction_raw') AS direction_raw,
       max(cell_text) FILTER (field_name = 'date_raw') AS date_raw,
       max(cell_text) FILTER (field_name = 'ym') AS ym,
       max(cell_text) FILTER (field_name = 'year') AS year,
       max(cell_text) FILTER (field_name = 'month') AS month,
       max(cell_text) FILTER (field_name = 'hs6') AS hs6,
       max(cell_text) FILTER (field_name = 'description') AS description,
       max(cell_text) FILTER (field_name = 'description_en') AS description_en,
       max(cell_text) FILTER (field_name = 'country') AS country,
       max(cell_text) FILTER (field_name = 'value_kusd') AS value_kusd,
       max(cell_text) FILTER (field_name = 'net_weight_mt') AS net_weight_mt,
       coalesce(string_agg(field_name, ',' ORDER BY field_name), '') AS present_fields,
       count(*) FILTER (headers > 1 AND field_name NOT LIKE 'description%') > 0 AS is_ambiguous
FROM extract_rows LEFT JOIN fields USING (source_file, row_idx)
GROUP BY source_file, row_idx
