SELECT * FROM annual_trade WHERE hs_code LIKE '8507%' AND contains(country_raw, 'Тайвань')
