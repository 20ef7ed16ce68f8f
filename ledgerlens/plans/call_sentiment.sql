-- Lexicon sentiment score and label of each staged call's latest transcript.
WITH l AS (
    SELECT call_id, call_transcript,
           row_number() OVER (PARTITION BY call_id ORDER BY load_timestamp DESC) AS rn
    FROM stg_call_center_log
), t AS (
    SELECT call_id, unnest(regexp_extract_all(lower(coalesce(call_transcript, '')), '[\p{L}\p{N}]+')) AS tok
    FROM l WHERE rn = 1
), s AS (
    SELECT call_id,
           sum(CASE WHEN tok IN ('thank', 'thanks', 'great', 'happy', 'excellent', 'resolved', 'good', 'quick', 'fine', 'approved') THEN 1
                    WHEN tok IN ('frustrated', 'terrible', 'bad', 'sorry', 'waiting', 'locked', 'declined', 'fraud', 'slow', 'missing', 'late') THEN -1
                    ELSE 0 END) AS score
    FROM t GROUP BY call_id
)
SELECT l.call_id, CAST(coalesce(s.score, 0) AS BIGINT) AS sentiment_score,
       CASE WHEN coalesce(s.score, 0) > 0 THEN 'positive' WHEN coalesce(s.score, 0) < 0 THEN 'negative' ELSE 'neutral' END
           AS sentiment_label
FROM l LEFT JOIN s ON s.call_id = l.call_id
WHERE l.rn = 1
