-- Latest copy of each staged call with tidy text, without calls that name no customer.
WITH l AS (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY load_timestamp DESC) AS rn FROM stg_call_center_log
)
SELECT call_id, rep_id, rep_name, customer_id,
       regexp_replace(trim(customer_name), ' {2,}', ' ', 'g') AS customer_name,
       customer_email, call_datetime, lower(trim(call_description)) AS call_description,
       CASE WHEN trim(call_transcript) = '' THEN NULL ELSE call_transcript END AS call_transcript,
       load_timestamp
FROM l WHERE rn = 1 AND customer_id IS NOT NULL
