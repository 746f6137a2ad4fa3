-- Groups of near copies by comparing every two documents that share a shingle (DuckDB).
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[first:first + 4], ' ') AS shingle
    FROM words, unnest(range(1, greatest(len(words) - 3, 2))) AS starts(first)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT own, other FROM shared JOIN sizes a ON a.doc_id = own JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
), reached(doc_id, found) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON own = found
)
SELECT doc_id, n_shingles, min(found) AS component_id, doc_id = min(found) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
