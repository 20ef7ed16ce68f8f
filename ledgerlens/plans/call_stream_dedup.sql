-- The latest copy of each staged call.
WITH l AS (SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY load_timestamp DESC) AS rn FROM stg_call_center_log)
SELECT call_id, rep_id, rep_name, customer_id, customer_name, customer_email, call_datetime, call_description,
       call_transcript, load_timestamp
FROM l WHERE rn = 1
