-- All characters with the Unicode property White_Space, as one text.
SELECT string_agg(chr(point::INTEGER), '')
FROM range(9, 12289) AS points(point)
WHERE point <= 13 OR point = 133 OR regexp_matches(chr(point::INTEGER), '\p{Z}')
