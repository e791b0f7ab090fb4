WITH listings AS (
    SELECT row_number() OVER (ORDER BY category_ord, position) AS place, category, product.*
    FROM (
        SELECT category_ord, category, unnest(products) AS product,
               generate_subscripts(products, 1) AS position
        FROM product_groups
    )
    WHERE product.hs6 IS NOT NULL
), last_listings AS (
    SELECT *, min(place) OVER (PARTITION BY hs6) AS first_place
    FROM listings
    QUALIFY place = max(place) OVER (PARTITION BY hs6)
)
SELECT (row_number() OVER (ORDER BY first_place) - 1)::INTEGER AS ord,
       hs6, category, tw_name, en_name, tw_10digit, note
FROM last_listings
