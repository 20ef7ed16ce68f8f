-- The ten best call transcripts for 'card declined fraud' by BM25.
WITH l AS (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY load_timestamp DESC) AS rn FROM stg_call_center_log
), d AS (
    SELECT *, regexp_extract_all(lower(coalesce(call_transcript, '')), '[\p{L}\p{N}]+') AS toks FROM l WHERE rn = 1
), docs AS (
    SELECT *, len(toks) AS dl FROM d WHERE len(toks) > 0
),
c AS (SELECT CAST(count(*) AS DOUBLE) AS n, avg(dl) AS avgdl FROM docs),
p AS (
    SELECT call_id, tok AS term, count(*) AS tf FROM (SELECT call_id, unnest(toks) AS tok FROM docs)
    WHERE tok IN ('card', 'declined', 'fraud') GROUP BY ALL
), df AS (SELECT term, CAST(count(*) AS DOUBLE) AS df FROM p GROUP BY term),
s AS (
    SELECT p.call_id,
           round(sum(ln(1 + (c.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2
                     / (p.tf + 1.2 * (0.25 + 0.75 * docs.dl / c.avgdl))), 6) AS score
    FROM p JOIN df ON df.term = p.term JOIN docs ON docs.call_id = p.call_id CROSS JOIN c
    GROUP BY p.call_id
),
t AS (SELECT * FROM s WHERE score > 0 ORDER BY score DESC, call_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY t.score DESC, t.call_id) AS INT) AS hit_rank, t.call_id, t.score, docs.call_datetime,
       docs.call_description, docs.rep_id, docs.rep_name, docs.customer_id, docs.customer_name, docs.call_transcript
FROM t JOIN docs ON docs.call_id = t.call_id
ORDER BY hit_rank
