-- Overlapping 1,500-character chunks with 200 characters of overlap.
WITH d AS (SELECT doc_id, text, lang, length(text) AS len FROM documents WHERE length(text) > 0),
c AS (
    SELECT doc_id, text, lang, unnest(range(0, greatest(1, CAST(floor((len - 201) / 1300) AS BIGINT) + 1))) AS i FROM d
)
SELECT doc_id, CAST(i AS INT) AS chunk_index, substring(text, CAST(1300 * i + 1 AS BIGINT), 1500) AS chunk_text, lang FROM c
