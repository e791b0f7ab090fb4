WITH sums AS (
    SELECT hs6, if(is_focus, '中國大陸', country) AS supplier, trade_date, sum(value_kusd) AS amount
    FROM monthly_trade WHERE direction = 'I' GROUP BY ALL
), windows AS (
    SELECT hs6, supplier, (trade_date + to_months(later::INTEGER))::DATE AS last_month,
           greatest(sum(amount), 0) AS amount
    FROM sums, range(12) AS months(later) WHERE supplier IS NOT NULL GROUP BY ALL
), suppliers AS (
    SELECT hs6, supplier, coalesce(max(amount) FILTER (last_month = latest), 0) AS current_kusd,
           max(amount) AS peak_kusd, peak_kusd - current_kusd AS spare
    FROM windows, (SELECT max(trade_date) AS latest FROM sums)
    WHERE last_month <= latest GROUP BY hs6, supplier
), stand_ins AS (
    SELECT lost.hs6, lost.supplier, lost.current_kusd, lost.peak_kusd, other.spare,
           row_number() OVER largest_first AS place, sum(other.spare) OVER largest_first AS covered
    FROM suppliers AS lost
    LEFT JOIN suppliers AS other ON lost.hs6 = other.hs6 AND lost.supplier <> other.supplier
    WHERE lost.current_kusd > 0
    WINDOW largest_first AS (
        PARTITION BY lost.hs6, lost.supplier ORDER BY other.spare DESC, other.supplier
    )
), losses AS (
    SELECT hs6, supplier, current_kusd, peak_kusd, coalesce(sum(spare), 0) AS others_spare,
           min(place) FILTER (covered >= current_kusd) AS needed
    FROM stand_ins GROUP BY ALL
)
SELECT hs6, supplier, current_kusd::DECIMAL(30, 3) AS current_kusd,
       peak_kusd::DECIMAL(30, 3) AS peak_kusd, others_spare::DECIMAL(30, 3) AS others_spare_kusd,
       greatest(current_kusd - others_spare, 0)::DECIMAL(30, 3) AS shortfall_kusd,
       100 * shortfall_kusd::DOUBLE / sum(current_kusd) OVER (PARTITION BY hs6)::DOUBLE
           AS shortfall_pct,
       needed::INTEGER AS replacements_needed
FROM losses
