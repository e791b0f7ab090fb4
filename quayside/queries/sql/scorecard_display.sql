SELECT ord, category, hs_code, tw_name, format('{:,.1f}', import_12m_usd_m) AS import_text,
       format('{:.1f}%', focus_pct_12m) AS focus_text,
       format('{:,.1f}', export_12m_usd_m) AS export_text, risk_band
FROM {{product_scorecard}}
