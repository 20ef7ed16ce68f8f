-- Lexical index of call transcripts: term counts per call and call lengths.
WITH l AS (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY load_timestamp DESC) AS rn FROM stg_call_center_log
), d AS (
    SELECT *, regexp_extract_all(lower(coalesce(call_transcript, '')), '[\p{L}\p{N}]+') AS toks FROM l WHERE rn = 1
), docs AS (
    SELECT *, len(toks) AS dl FROM d WHERE len(toks) > 0
)
SELECT call_id, tok AS term, CAST(count(*) AS INT) AS tf, CAST(any_value(dl) AS INT) AS doc_length
FROM (SELECT call_id, dl, unnest(toks) AS tok FROM docs)
GROUP BY call_id, tok
