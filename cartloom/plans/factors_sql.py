"""DuckDB SQL equivalents of the SQL-expressible plans in :mod:`cartloom.plans.factors`."""

VECTOR_NEIGHBOURS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
compared AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
)
SELECT vec_id, (row_number() OVER nearest)::INT AS pos, neighbour_id, similarity FROM compared
WINDOW nearest AS (PARTITION BY vec_id ORDER BY round(similarity, 9) DESC, neighbour_id)
QUALIFY pos <= 10
"""
