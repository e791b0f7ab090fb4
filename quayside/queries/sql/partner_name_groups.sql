WITH RECURSIVE pairs AS (
    SELECT nullif(trim(one, {{white_space}}), '') AS one,
           nullif(trim(other, {{white_space}}), '') AS other
    FROM (
        SELECT country_raw AS one, country AS other FROM annual_trade
        UNION SELECT source_name, target_name FROM name_translations WHERE name_kind = 'country'
        UNION SELECT country, NULL FROM monthly_trade
    )
), names AS (
    SELECT name, replace(lower(name), chr(1110), 'i') AS folded
    FROM (SELECT one AS name FROM pairs UNION SELECT other FROM pairs)
    WHERE name IS NOT NULL
), links AS (
    SELECT one, other FROM pairs
    UNION SELECT other, one FROM pairs
    UNION SELECT a.name, b.name FROM names AS a JOIN names AS b USING (folded)
), reachable AS (
    SELECT name, name AS reached FROM names
    UNION
    SELECT name, other FROM reachable JOIN links ON one = reached WHERE other IS NOT NULL
)
SELECT name AS partner_name, min(reached) AS group_name, count(*) AS group_size
FROM reachable
GROUP BY name
