SELECT measure, trade_year,
       max(country) FILTER (place = 1) AS rank1_country, max(amount) FILTER (place = 1) AS rank1_amount,
       max(country) FILTER (place = 2) AS rank2_country, max(amount) FILTER (place = 2) AS rank2_amount,
       max(country) FILTER (place = 3) AS rank3_country, max(amount) FILTER (place = 3) AS rank3_amount,
       max(place) FILTER (country = 'Taiwan') AS watched_rank,
       coalesce(max(amount) FILTER (country = 'Taiwan'), 0) AS watched_amount
FROM {{heading_amounts}}
GROUP BY ALL
