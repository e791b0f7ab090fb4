SELECT country,
       trim(concat(if(country = '其他', '', flag_text), ' ', country), {{white_space}}) AS country_display,
       row_number() OVER (ORDER BY amount DESC, country)::INTEGER AS display_order,
       amount::DECIMAL(30, 3) AS value_kusd, amount::DOUBLE / 1000000 AS value_usd_bn
FROM (SELECT country, sum(value_kusd) AS amount FROM {{battery_exports}} GROUP BY country)
LEFT JOIN partner_flags USING (country)
WHERE country IS NOT NULL
QUALIFY display_order <= 15
