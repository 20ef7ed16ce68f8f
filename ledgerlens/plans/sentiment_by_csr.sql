-- Sentiment shares per representative version, ranked by negative share within department.
WITH g AS (
    SELECT d.csr_key, d.csr_id, d.department, sum(f.call_count) AS calls,
           sum(f.positive_call_count) AS po, sum(f.negative_call_count) AS ne, sum(f.neutral_call_count) AS nu
    FROM fact_csr_interaction f JOIN dim_csr d ON d.csr_key = f.csr_key GROUP BY ALL
), p AS (
    SELECT csr_key, csr_id, department, CAST(calls AS BIGINT) AS calls, CAST((2 * po * 10000 + calls) // (2 * NULLIF(calls, 0)) AS DECIMAL(38,0)) * 0.01 AS positive_pct,
           CAST((2 * ne * 10000 + calls) // (2 * NULLIF(calls, 0)) AS DECIMAL(38,0)) * 0.01 AS negative_pct, CAST((2 * nu * 10000 + calls) // (2 * NULLIF(calls, 0)) AS DECIMAL(38,0)) * 0.01 AS neutral_pct
    FROM g
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY department ORDER BY negative_pct DESC NULLS LAST) AS INT) AS negative_rank FROM p
