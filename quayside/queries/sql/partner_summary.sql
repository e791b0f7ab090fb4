WITH sums AS (
    SELECT trade_year, period_label, coalesce(sum(value_kusd), 0)::DECIMAL(30, 3) AS value_kusd,
           coalesce(sum(net_weight_mt), 0)::DECIMAL(30, 3) AS net_weight_mt,
           string_agg(DISTINCT hs_code, ', ' ORDER BY hs_code) AS hs_codes
    FROM {{filter_partner_keyword}}
    GROUP BY ALL
)
SELECT *,
       (if(abs(value_kusd % 2) = 0.5, trunc(value_kusd), round(value_kusd)) * 0.001)::DECIMAL(30, 3)
           AS value_usd_m
FROM sums
