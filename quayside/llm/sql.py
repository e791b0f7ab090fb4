"""DuckDB SQL reference implementations of selected queries, for cross-checking their results."""

BOILERPLATE_REMOVAL = """
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split
    )
), boilerplate AS (
    SELECT content, true AS removed
    FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content HAVING count(*) >= 4
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS text,
           count(removed) AS removed_lines
    FROM lines LEFT JOIN boilerplate USING (content)
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(removed_lines, 0) AS removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_inner_product(asked.weights, other.weights)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""
