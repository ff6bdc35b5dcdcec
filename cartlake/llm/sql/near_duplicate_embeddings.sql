-- Every pair by brute force. The index may miss a few of those close to the threshold.
WITH RECURSIVE usable AS MATERIALIZED (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector
  FROM embeddings
  WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
    AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS MATERIALIZED (
  SELECT a.vec_id, b.vec_id AS other
  FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
  WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reached (vec_id, other) AS (
  SELECT vec_id, vec_id FROM embeddings
  UNION
  SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT
  vec_id,
  (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
  min(other) AS component_id,
  vec_id = component_id AS kept
FROM reached
GROUP BY vec_id
