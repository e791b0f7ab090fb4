SELECT coalesce(sum(value_kusd) FILTER (direction = 'I'), 0)::DOUBLE / 1000000 AS import_usd_bn,
       coalesce(sum(value_kusd) FILTER (direction = 'E'), 0)::DOUBLE / 1000000 AS export_usd_bn
FROM {{aged_rows}}
WHERE age < 12 AND hs6 = '850760'
