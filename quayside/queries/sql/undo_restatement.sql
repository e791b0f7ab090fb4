WITH both_sides AS (
    SELECT *, 1 AS loaded, 0 AS restated FROM monthly_trade
    UNION ALL BY NAME
    SELECT *, 0 AS loaded, 1 AS restated FROM {{restate_fact}}
), copies AS (
    SELECT * EXCLUDE (loaded, restated), sum(loaded) AS loaded, sum(restated) AS restated
    FROM both_sides GROUP BY ALL
), steps AS (
    SELECT *, 1 AS fact_version, 0 AS had, loaded AS has FROM copies
    UNION ALL SELECT *, 2, loaded, restated FROM copies
    UNION ALL SELECT *, 3, restated, loaded FROM copies
)
SELECT fact_version, trade_year, direction, category,
       sum(has)::BIGINT AS row_count,
       sum(has::INTEGER * value_kusd)::DECIMAL(30, 3) AS value_kusd,
       sum(if(had = 0, has, 0))::BIGINT AS added_rows,
       sum(if(has = 0, had, 0))::BIGINT AS removed_rows
FROM steps
GROUP BY ALL
HAVING row_count > 0 OR removed_rows > 0
