-- Each source's five best English chunks for 'thing thble'; repeated chunks belong to the lowest document.
WITH cut AS (
    SELECT doc_id, lang, source, unnest(range(0, greatest(1, CAST(floor((length(text) - 201) / 1300) AS BIGINT) + 1))) AS i, text
    FROM documents WHERE length(text) > 0
),
chunks AS (SELECT doc_id, i, lang, source, substring(text, CAST(1300 * i + 1 AS BIGINT), 1500) AS chunk FROM cut),
entries AS (
    SELECT *, regexp_extract_all(lower(chunk), '[\p{L}\p{N}]+') AS words FROM chunks
    QUALIFY row_number() OVER (PARTITION BY chunk ORDER BY doc_id, i) = 1
),
corpus AS (SELECT count(*) AS n, avg(len(words)) AS avgdl FROM entries WHERE len(words) > 0),
postings AS (
    SELECT doc_id, i, term, count(*) AS tf FROM (SELECT doc_id, i, unnest(words) AS term FROM entries)
    WHERE term IN ('thing', 'thble') GROUP BY ALL
),
frequency AS (SELECT term, count(*) AS df FROM postings GROUP BY term),
scores AS (
    SELECT doc_id, i, lang, source, round(sum(
        ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(words) / avgdl))
    ), 6) AS score
    FROM postings JOIN frequency USING (term) JOIN entries USING (doc_id, i) CROSS JOIN corpus
    GROUP BY ALL
)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY score DESC, doc_id, i) AS INT) AS hit_rank,
       doc_id, CAST(i AS INT) AS chunk_index, score
FROM scores WHERE score > 0 AND lang = 'en'
QUALIFY hit_rank <= 5
