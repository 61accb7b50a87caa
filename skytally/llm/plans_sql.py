"""DuckDB queries for the corpus plans that can be expressed entirely in SQL."""

EXACT_COPY_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
), grouped AS (
    SELECT doc_id, bare,
           first(doc_id) OVER (PARTITION BY bare ORDER BY code_points DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY bare) AS group_size
    FROM normalised
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM grouped
"""
