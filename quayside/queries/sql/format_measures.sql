SELECT hs6, trade_year, format('{:,.1f}', total_kusd::DOUBLE / 1000) AS millions_text,
       format('{:,}K', trunc(focus_kusd)::BIGINT) AS focus_text,
       coalesce(format('{:.1f}%', focus_pct), '—') AS share_text
FROM {{join_part_to_total}}
