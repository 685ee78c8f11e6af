"""The exact vector jobs in DuckDB SQL, using brute-force nearest-neighbour search."""

_VECTORS_CTE = """vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(v) = 64 AND len([x FOR x IN v IF isfinite(x)]) = 64 AND len([x FOR x IN v IF x <> 0]) > 0)"""

VECTOR_NORMALIZE = f"""WITH {_VECTORS_CTE}
SELECT vec_id, [x / nullif(list_sum(v), 0) FOR x IN v] AS by_sum,
       [x / sqrt(list_dot_product(v, v)) FOR x IN v] AS by_length
FROM vectors"""

VECTOR_DISTANCES = f"""WITH {_VECTORS_CTE}
SELECT a.vec_id, b.vec_id AS query_id, list_sum([abs(p[1] - p[2]) FOR p IN list_zip(a.v, b.v)]) AS manhattan,
       list_distance(a.v, b.v) AS euclidean, list_cosine_similarity(a.v, b.v) AS cosine_similarity
FROM vectors a JOIN vectors b USING (label) WHERE b.vec_id IN (SELECT min(vec_id) FROM vectors GROUP BY label)"""

VECTOR_NEAREST_K = f"""WITH {_VECTORS_CTE},
pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id, unnest(['manhattan', 'euclidean', 'cosine']) AS metric,
           unnest([list_sum([abs(p[1] - p[2]) FOR p IN list_zip(a.v, b.v)]), list_distance(a.v, b.v),
                   1 - list_cosine_similarity(a.v, b.v)]) AS d
    FROM vectors a, vectors b),
distances AS (SELECT *, CASE WHEN d < 1e-9 THEN 0 ELSE d END AS distance FROM pairs)
SELECT vec_id, metric,
       row_number() OVER (PARTITION BY vec_id, metric ORDER BY round(distance, 9), neighbor_id)::INT AS rank,
       neighbor_id, distance
FROM distances QUALIFY rank <= 5"""
