WITH RECURSIVE directed AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM directed a, directed b
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
),
reached AS (
    SELECT vec_id, vec_id AS one FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links USING (one)
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.one = vec_id) AS n_links,
    min(one) AS component_id,
    vec_id = min(one) AS kept
FROM reached
GROUP BY vec_id
