WITH items AS (
    SELECT item_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                       '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[i + 1:i + 13], ' ') FOR i IN range(greatest(len(words) - 12, 1))]) AS run
    FROM items WHERE len(words) > 0
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM document_words
), onward AS (
    SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM places
), stretches AS (
    SELECT doc_id, start, array_to_string(words[:size], ' ') AS run FROM onward, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word FROM stretches JOIN windows USING (run)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
