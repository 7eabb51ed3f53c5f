WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT row_no, shingle, count(*) OVER (PARTITION BY row_no) AS size
    FROM (
        SELECT DISTINCT row_no, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM texts
    )
), links AS (
    SELECT a.row_no, b.row_no AS other
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING count(*) / (a.size + b.size - count(*)) >= 0.8
), reached AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, class_id, n_links
FROM texts
JOIN (SELECT row_no, min(doc_id) AS class_id FROM reached GROUP BY row_no) USING (row_no)
JOIN (SELECT row_no, count(*) - 1 AS n_links FROM links GROUP BY row_no) USING (row_no)
