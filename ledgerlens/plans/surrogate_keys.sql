-- Distinct staged calls numbered 1..N by call time, then call_id.
WITH l AS (
    SELECT call_id, call_datetime, row_number() OVER (PARTITION BY call_id ORDER BY load_timestamp DESC) AS rn
    FROM stg_call_center_log
)
SELECT call_id, row_number() OVER (ORDER BY call_datetime, call_id) AS call_number FROM l WHERE rn = 1
