WITH RECURSIVE reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN shingle_links links ON links.doc_id = reached.other
)
SELECT doc_id, min(other) AS class_id,
       (SELECT count(*) FROM shingle_links links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
