WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare_text
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_merit AS keep_id, count(*) OVER (PARTITION BY bare_text) AS group_size,
       row_number() OVER by_merit = 1 AS kept, sha256(bare_text) AS text_sha256
FROM bare
WINDOW by_merit AS (PARTITION BY bare_text ORDER BY n_chars DESC, doc_id NULLS LAST)
