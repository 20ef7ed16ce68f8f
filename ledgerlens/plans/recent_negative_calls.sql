-- The three latest negative calls with their latest staged transcript.
WITH t AS (
    SELECT call_id, call_datetime, customer_key, call_description FROM fact_csr_interaction
    WHERE negative_call_count = 1 ORDER BY call_datetime DESC, call_id DESC LIMIT 3
), s AS (
    SELECT call_id, call_transcript, row_number() OVER (PARTITION BY call_id ORDER BY load_timestamp DESC) AS rn
    FROM stg_call_center_log
)
SELECT CAST(row_number() OVER (ORDER BY t.call_datetime DESC, t.call_id DESC) AS INT) AS call_rank, t.call_id,
       t.call_datetime, t.customer_key, t.call_description, s.call_transcript
FROM t LEFT JOIN s ON s.call_id = t.call_id AND s.rn = 1
