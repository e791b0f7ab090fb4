SELECT measure, country,
       sum(if(trade_year = 2019, amount, 0))::DECIMAL(30, 3) AS y2019,
       sum(if(trade_year = 2020, amount, 0))::DECIMAL(30, 3) AS y2020,
       sum(if(trade_year = 2021, amount, 0))::DECIMAL(30, 3) AS y2021,
       sum(if(trade_year = 2022, amount, 0))::DECIMAL(30, 3) AS y2022,
       sum(if(trade_year = 2023, amount, 0))::DECIMAL(30, 3) AS y2023,
       sum(if(trade_year = 2024, amount, 0))::DECIMAL(30, 3) AS y2024,
       sum(if(trade_year = 2025, amount, 0))::DECIMAL(30, 3) AS y2025,
       sum(if(trade_year = 2026, amount, 0))::DECIMAL(30, 3) AS y2026
FROM {{heading_amounts}}
GROUP BY ALL
