SELECT DISTINCT hs6, en_name, category,
       if(length(hs6) = 6, hs6[1:4] || '.' || hs6[5:6], hs6) AS hs_code, hs6 || ' ' || en_name AS label,
       trim(split_part(category, '(', 1), {{white_space}}) AS short_category
FROM monthly_trade
