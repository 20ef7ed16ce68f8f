-- Interaction fact rows built from the latest copy of each staged call.
WITH l AS (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY load_timestamp DESC) AS rn FROM stg_call_center_log
), t AS (
    SELECT call_id, unnest(regexp_extract_all(lower(coalesce(call_transcript, '')), '[\p{L}\p{N}]+')) AS tok
    FROM l WHERE rn = 1
), s AS (
    SELECT call_id,
           sum(CASE WHEN tok IN ('thank', 'thanks', 'great', 'happy', 'excellent', 'resolved', 'good', 'quick', 'fine', 'approved') THEN 1
                    WHEN tok IN ('frustrated', 'terrible', 'bad', 'sorry', 'waiting', 'locked', 'declined', 'fraud', 'slow', 'missing', 'late') THEN -1
                    ELSE 0 END) AS score
    FROM t GROUP BY call_id
), c AS (
    SELECT l.*, CASE WHEN coalesce(s.score, 0) > 0 THEN 'positive' WHEN coalesce(s.score, 0) < 0 THEN 'negative'
                     ELSE 'neutral' END AS label
    FROM l LEFT JOIN s ON s.call_id = l.call_id WHERE l.rn = 1
), v AS (
    SELECT c.call_id, d.csr_key,
           row_number() OVER (PARTITION BY c.call_id ORDER BY d.effective_date DESC, d.csr_key DESC) AS rn2
    FROM c JOIN dim_csr d ON d.csr_id = c.rep_id AND d.effective_date <= CAST(c.call_datetime AS DATE)
                          AND d.expiry_date > CAST(c.call_datetime AS DATE)
)
SELECT c.call_id, v.csr_key,
       CASE WHEN c.customer_id IN (SELECT customer_key FROM dim_customer) THEN c.customer_id END AS customer_key,
       CAST(strftime(c.call_datetime, '%Y%m%d') AS BIGINT) AS interaction_date_key, c.call_datetime,
       lower(trim(c.call_description)) AS call_description, c.label AS sentiment_label, 1 AS call_count,
       CAST(c.label = 'positive' AS INT) AS positive_call_count, CAST(c.label = 'neutral' AS INT) AS neutral_call_count,
       CAST(c.label = 'negative' AS INT) AS negative_call_count
FROM c LEFT JOIN v ON v.call_id = c.call_id AND v.rn2 = 1
