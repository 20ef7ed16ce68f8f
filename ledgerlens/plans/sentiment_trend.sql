-- Weekly call volume and sentiment shares.
WITH g AS (
    SELECT CAST(date_trunc('week', CAST(call_datetime AS DATE)) AS DATE) AS week_start, sum(call_count) AS calls,
           sum(positive_call_count) AS po, sum(negative_call_count) AS ne, sum(neutral_call_count) AS nu
    FROM fact_csr_interaction GROUP BY 1
)
SELECT week_start, CAST(calls AS BIGINT) AS calls, CAST((2 * po * 10000 + calls) // (2 * NULLIF(calls, 0)) AS DECIMAL(38,0)) * 0.01 AS positive_pct, CAST((2 * ne * 10000 + calls) // (2 * NULLIF(calls, 0)) AS DECIMAL(38,0)) * 0.01 AS negative_pct, CAST((2 * nu * 10000 + calls) // (2 * NULLIF(calls, 0)) AS DECIMAL(38,0)) * 0.01 AS neutral_pct
FROM g ORDER BY week_start
