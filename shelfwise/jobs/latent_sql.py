"""DuckDB SQL for brute-force nearest neighbor search over the stored latent factors."""

STORED_FACTOR_NEIGHBORS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS length
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
)
SELECT vec_id,
       row_number() OVER (PARTITION BY vec_id ORDER BY round(cosine, 9) DESC, similar_id)::INT
           AS rank,
       similar_id, cosine
FROM (
    SELECT a.vec_id, b.vec_id AS similar_id,
           if(least(a.length, b.length) < 1e-9, 0,
              list_dot_product(a.v, b.v) / (a.length * b.length)) AS cosine
    FROM usable a JOIN usable b ON a.vec_id != b.vec_id
) QUALIFY rank <= 10
"""
