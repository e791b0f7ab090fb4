WITH mover AS {{kpi_top_mover}},
top AS {{kpi_top_destination}},
materials AS {{kpi_material_imports}},
finished AS {{kpi_finished_goods}}
SELECT coalesce(COLUMNS(*), '—')
FROM (
    SELECT (SELECT country FROM mover) AS mover_country,
           (SELECT if(delta_kusd >= 0, '+', '') || format('{:,.1f}M USD', delta_kusd::DOUBLE / 1000)
            FROM mover) AS mover_change,
           (SELECT country FROM top) AS top_country,
           (SELECT format('{:,}K', trunc(value_kusd)::BIGINT) FROM top) AS top_value,
           (SELECT format('{:.2f}', nullif(import_usd_bn, 0)) FROM materials) AS material_import_bn,
           (SELECT format('{:.1f}', focus_pct) FROM materials) AS material_focus_pct,
           (SELECT format('{:.2f}', nullif(import_usd_bn, 0)) FROM finished) AS finished_import_bn,
           (SELECT format('{:.2f}', nullif(export_usd_bn, 0)) FROM finished) AS finished_export_bn,
           strftime(first_import_date, '%Y-%m') || ' – ' || strftime(last_date, '%Y-%m') AS date_range
    FROM {{fact_profile}}
)
