SELECT * EXCLUDE (months_covered, country_raw)
FROM {{translated_sheet_rows}}
WHERE contains(country_raw, 'Тайвань')
