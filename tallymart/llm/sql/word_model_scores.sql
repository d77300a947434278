WITH tokens AS (
    SELECT doc_id,
           -- The CRC-32 of the id's digits, eight rounds to a byte.
           xor(list_reduce(
               [if(i % 8 = 0, ascii((doc_id::VARCHAR)[i // 8 + 1]), 0)::BIGINT FOR i IN range(8 * length(doc_id::VARCHAR))],
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295
           ), 4294967295) % 10 = 0 AS held_out,
           unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM lowered_documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       fsum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
