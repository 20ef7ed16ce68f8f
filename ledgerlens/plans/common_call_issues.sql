-- The ten most frequent call issues.
WITH g AS (
    SELECT lower(trim(call_description)) AS issue, sum(call_count) AS calls, count(DISTINCT customer_key) AS callers,
           sum(negative_call_count) AS ne
    FROM fact_csr_interaction WHERE call_description IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, issue) AS INT) AS issue_rank, issue, CAST(calls AS BIGINT) AS calls,
       callers, CAST((2 * ne * 10000 + calls) // (2 * NULLIF(calls, 0)) AS DECIMAL(38,0)) * 0.01 AS negative_pct
FROM g ORDER BY calls DESC, issue LIMIT 10
