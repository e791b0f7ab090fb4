SELECT coalesce(sum(value_kusd), 0)::DOUBLE / 1000000 AS import_usd_bn,
       (coalesce(sum(value_kusd) FILTER (is_focus), 0) * 100000)::DOUBLE
           / nullif(sum(value_kusd) * 1000, 0)::DOUBLE AS focus_pct
FROM {{aged_rows}}
WHERE age < 12 AND direction = 'I' AND hs6 <> '850760'
