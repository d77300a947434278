-- Every pair of documents, in both directions, whose 5-word shingles have a Jaccard similarity of 0.8 or more.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered_documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(greatest(len(words), 1))) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, coalesce(string_agg(word, ' ') OVER five, '') AS shingle
    FROM places WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 5, 0)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
)
SELECT a.doc_id, b.doc_id AS other
FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
GROUP BY a.doc_id, b.doc_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
