-- The ten transcripts that match each issue best, over the latest staged copy of every call.
WITH latest AS (
    SELECT * FROM stg_call_center_log
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY load_timestamp DESC) = 1
),
calls AS (
    SELECT call_id, lower(trim(call_description, ' ')) AS issue,
           regexp_extract_all(lower(coalesce(call_transcript, '')), '[\p{L}\p{N}]+') AS words
    FROM latest
),
words AS (
    SELECT call_id, len(words) AS doc_length, unnest(words) AS term FROM calls WHERE len(words) > 0
),
postings AS (SELECT call_id, doc_length, term, count(*) AS tf FROM words GROUP BY ALL),
corpus AS (SELECT count(*) AS n, avg(len(words)) AS avgdl FROM calls WHERE len(words) > 0),
frequency AS (SELECT term, count(*) AS df FROM postings GROUP BY term),
queries AS (
    SELECT DISTINCT issue, unnest(regexp_extract_all(issue, '[\p{L}\p{N}]+')) AS term
    FROM (SELECT DISTINCT issue FROM calls)
),
scores AS (
    SELECT issue, call_id, round(sum(
        ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_length / avgdl))
    ), 6) AS score
    FROM queries JOIN postings USING (term) JOIN frequency USING (term) CROSS JOIN corpus
    GROUP BY issue, call_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY issue ORDER BY score DESC, call_id) AS hit_rank FROM scores WHERE score > 0
)
SELECT r.issue, r.hit_rank::INT AS hit_rank, r.call_id, r.score, coalesce(c.issue = r.issue, false) AS own_issue
FROM ranked r JOIN calls c USING (call_id)
WHERE hit_rank <= 10
