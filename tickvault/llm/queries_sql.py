"""The corpus reports whose results can be stated exactly, in DuckDB SQL. The tests compare the two."""

EMBEDDING_GROUPS = """
WITH RECURSIVE vectors AS (
    SELECT row_number() OVER () AS row_no, vec_id, label,
           CASE WHEN list_count(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
                 AND len(list_filter(embedding, lambda x: x <> 0)) > 0
                THEN embedding::DOUBLE[] END AS vector
    FROM embeddings
),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other FROM vectors a JOIN vectors b USING (label)
    WHERE a.row_no <> b.row_no
      AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.98
),
reached AS (
    SELECT row_no, vec_id AS found FROM vectors
    UNION
    SELECT links.other, found FROM reached JOIN links USING (row_no)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.row_no = v.row_no) AS n_links,
       component_id, coalesce(vec_id = component_id, false) AS kept
FROM vectors v JOIN (SELECT row_no, min(found) AS component_id FROM reached GROUP BY ALL) USING (row_no)
"""
