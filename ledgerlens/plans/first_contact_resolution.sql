-- Share of each representative's calls without another call about the same issue within seven days.
WITH calls AS (
    SELECT csr_interaction_key, customer_key, csr_key, call_datetime, lower(trim(call_description, ' ')) AS issue
    FROM fact_csr_interaction WHERE call_description IS NOT NULL
),
judged AS (
    SELECT c.*, EXISTS (
        SELECT 1 FROM calls l
        WHERE l.customer_key = c.customer_key AND l.issue = c.issue
          AND l.call_datetime > c.call_datetime AND l.call_datetime <= c.call_datetime + INTERVAL 168 HOUR
    ) AS repeated
    FROM calls c WHERE c.call_datetime < TIMESTAMP '2025-10-25'
)
SELECT d.csr_id, count(*) AS calls, count(*) FILTER (repeated) AS repeated_calls,
       (count(*) - count(*) FILTER (repeated)) / count(*)::DOUBLE * 100 AS resolved_pct
FROM judged j LEFT JOIN dim_csr d USING (csr_key) GROUP BY d.csr_id
