-- The entry in force for each kind and trimmed name.
SELECT name_kind, trimmed AS source_name, arg_max(target_name, entry_id) AS target_name
FROM (SELECT *, trim(source_name, {{white_space}}) AS trimmed FROM name_translations)
GROUP BY name_kind, trimmed
