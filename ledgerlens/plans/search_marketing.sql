-- The ten best distinct document chunks for 'thing thble' by BM25.
WITH d AS (SELECT doc_id, text, lang, source, length(text) AS len FROM documents WHERE length(text) > 0),
ch AS (
    SELECT doc_id, lang, source, i, substring(text, CAST(1300 * i + 1 AS BIGINT), 1500) AS chunk_text
    FROM (SELECT *, unnest(range(0, greatest(1, CAST(floor((len - 201) / 1300) AS BIGINT) + 1))) AS i FROM d)
), u AS (
    SELECT chunk_text, arg_min(doc_id, (doc_id, i)) AS doc_id, arg_min(i, (doc_id, i)) AS chunk_index,
           arg_min(lang, (doc_id, i)) AS lang, arg_min(source, (doc_id, i)) AS source
    FROM ch GROUP BY chunk_text
), docs AS (
    SELECT *, len(toks) AS dl FROM (SELECT *, regexp_extract_all(lower(chunk_text), '[\p{L}\p{N}]+') AS toks FROM u)
    WHERE len(toks) > 0
), c AS (SELECT CAST(count(*) AS DOUBLE) AS n, avg(dl) AS avgdl FROM docs),
p AS (
    SELECT doc_id, chunk_index, tok AS term, count(*) AS tf
    FROM (SELECT doc_id, chunk_index, unnest(toks) AS tok FROM docs)
    WHERE tok IN ('thing', 'thble') GROUP BY ALL
), df AS (SELECT term, CAST(count(*) AS DOUBLE) AS df FROM p GROUP BY term),
s AS (
    SELECT p.doc_id, p.chunk_index,
           round(sum(ln(1 + (c.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2
                     / (p.tf + 1.2 * (0.25 + 0.75 * docs.dl / c.avgdl))), 6) AS score
    FROM p JOIN df ON df.term = p.term
    JOIN docs ON docs.doc_id = p.doc_id AND docs.chunk_index = p.chunk_index CROSS JOIN c
    GROUP BY p.doc_id, p.chunk_index
), t AS (SELECT * FROM s WHERE score > 0 ORDER BY score DESC, doc_id, chunk_index LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY t.score DESC, t.doc_id, t.chunk_index) AS INT) AS hit_rank, t.doc_id,
       CAST(t.chunk_index AS INT) AS chunk_index, t.score, docs.lang, docs.source
FROM t JOIN docs ON docs.doc_id = t.doc_id AND docs.chunk_index = t.chunk_index
ORDER BY hit_rank
