SELECT country,
       trim(concat(if(country = '其他', '', flag_text), ' ', country), {{white_space}}) AS country_display
FROM (SELECT DISTINCT country FROM monthly_trade WHERE country IS NOT NULL)
LEFT JOIN partner_flags USING (country)
