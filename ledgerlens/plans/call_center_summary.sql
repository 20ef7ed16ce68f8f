-- One row of call-centre indicators for August and September 2025.
WITH g AS (
    SELECT count(*) AS total_interactions, sum(f.call_count) AS v,
           sum(f.positive_call_count) AS p, sum(f.negative_call_count) AS ng, sum(f.neutral_call_count) AS nu,
           count(DISTINCT f.csr_key) AS unique_csrs,
           count(DISTINCT CASE WHEN d.department = 'Premium' THEN f.csr_key END) AS premium_csrs,
           count(DISTINCT CASE WHEN d.department = 'General' THEN f.csr_key END) AS general_csrs,
           min(f.interaction_date_key) AS min_interaction_date, max(f.interaction_date_key) AS max_interaction_date,
           count(DISTINCT f.interaction_date_key) AS distinct_interaction_days, count(f.call_count) AS cn
    FROM fact_csr_interaction f
    LEFT JOIN dim_csr d ON d.csr_key = f.csr_key
    WHERE f.interaction_date_key BETWEEN 20250801 AND 20250930
)
SELECT total_interactions, CAST(v AS BIGINT) AS total_call_volume,
       CAST(CAST((2 * p * 1000 + v) // (2 * NULLIF(v, 0)) AS DECIMAL(38,0)) * 0.1 AS VARCHAR) || '%' AS positive_sentiment_pct,
       CAST(CAST((2 * ng * 1000 + v) // (2 * NULLIF(v, 0)) AS DECIMAL(38,0)) * 0.1 AS VARCHAR) || '%' AS negative_sentiment_pct,
       CAST(CAST((2 * nu * 1000 + v) // (2 * NULLIF(v, 0)) AS DECIMAL(38,0)) * 0.1 AS VARCHAR) || '%' AS neutral_sentiment_pct,
       unique_csrs, premium_csrs, general_csrs, min_interaction_date, max_interaction_date, distinct_interaction_days,
       CAST(sign(v) * ((2 * abs(v) * 100 + cn) // (2 * NULLIF(cn, 0))) AS DECIMAL(38,0)) * 0.01 AS avg_call_count
FROM g
