WITH imports AS (
    SELECT hs6, trade_date AS month, sum(value_kusd) AS amount,
           sum(value_kusd) FILTER (is_focus) AS focus
    FROM monthly_trade
    WHERE direction = 'I'
    GROUP BY ALL
), calendar AS (
    SELECT hs6,
           unnest(generate_series(min(month), (SELECT max(month) FROM imports), INTERVAL 1 MONTH))::DATE
               AS trade_date
    FROM imports
    GROUP BY hs6
), banded AS (
    SELECT calendar.hs6, trade_date,
           coalesce(sum(amount), 0)::DECIMAL(30, 3) AS total_12m_kusd,
           coalesce(sum(focus), 0)::DECIMAL(30, 3) AS focus_12m_kusd,
           if(total_12m_kusd > 0, (focus_12m_kusd * 100000)::DOUBLE / (total_12m_kusd * 1000)::DOUBLE, 0)
               AS focus_pct,
           CASE WHEN focus_pct >= 69.95 THEN 'high' WHEN focus_pct >= 39.95 THEN 'medium'
                ELSE 'low' END AS risk_band
    FROM calendar
    LEFT JOIN imports
        ON imports.hs6 = calendar.hs6 AND month BETWEEN trade_date - INTERVAL 11 MONTH AND trade_date
    GROUP BY calendar.hs6, trade_date
)
SELECT *, lag(risk_band) OVER (PARTITION BY hs6 ORDER BY trade_date) AS previous_band FROM banded
