WITH sums AS (
    SELECT direction, hs6, country, trade_date, sum(value_kusd) AS traded
    FROM monthly_trade WHERE direction IN ('I', 'E') GROUP BY ALL
), calendar AS (
    SELECT direction,
           unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 MONTH))::DATE AS trade_date
    FROM sums GROUP BY direction
), series AS (
    SELECT *, coalesce(traded, 0) AS amount
    FROM (SELECT DISTINCT direction, hs6, country FROM sums WHERE country IS NOT NULL)
    JOIN calendar USING (direction)
    LEFT JOIN sums USING (direction, hs6, country, trade_date)
), splits AS (
    SELECT direction, hs6, country, trade_date AS shift_date,
           (count(traded) OVER lane)::INTEGER AS months_present,
           count(*) OVER earlier AS early, count(*) OVER lane - early AS late,
           sum(amount) OVER earlier AS early_sum, sum(amount) OVER lane - early_sum AS late_sum,
           var_pop(amount) OVER lane * (early + late) AS variation
    FROM series
    WINDOW lane AS (PARTITION BY direction, hs6, country),
           earlier AS (lane ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), gains AS (
    SELECT *, (early_sum * late - late_sum * early)::DOUBLE ** 2 / (early * late * (early + late)) AS gain
    FROM splits WHERE early >= 6 AND late >= 6
    QUALIFY gain > 0 AND gain >= max(gain) OVER (PARTITION BY direction, hs6, country) * (1 - 1e-14)
)
SELECT direction, hs6, country, shift_date, months_present,
       early_sum::DOUBLE / early AS before_avg_kusd, late_sum::DOUBLE / late AS after_avg_kusd,
       100 * gain / variation AS explained_pct
FROM gains
QUALIFY row_number() OVER (PARTITION BY direction, hs6, country ORDER BY shift_date) = 1
