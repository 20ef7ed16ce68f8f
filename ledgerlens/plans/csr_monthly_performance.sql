-- Call volume, sentiment shares and active days per representative version and month number.
WITH g AS (
    SELECT f.csr_key, f.interaction_date_key // 100 % 100 AS m,
           any_value(d.csr_id) AS csr_id, any_value(d.full_name) AS full_name,
           any_value(d.department) AS department, any_value(d.specialization) AS specialization,
           sum(f.call_count) AS v, sum(f.positive_call_count) AS p, sum(f.negative_call_count) AS ng,
           sum(f.neutral_call_count) AS nu, count(DISTINCT f.interaction_date_key) AS active_days,
           min(f.call_count) AS min_call_count, max(f.call_count) AS max_call_count,
           count(f.call_count) AS cn
    FROM fact_csr_interaction f
    LEFT JOIN dim_csr d ON d.csr_key = f.csr_key
    WHERE f.interaction_date_key BETWEEN 20250801 AND 20250930
    GROUP BY f.csr_key, m
)
SELECT csr_id, full_name, department, specialization,
       strftime(make_date(2000, CAST(m AS INT), 1), '%b') AS month_name,
       CAST(v AS BIGINT) AS monthly_call_volume,
       CAST(CAST((2 * p * 1000 + v) // (2 * NULLIF(v, 0)) AS DECIMAL(38,0)) * 0.1 AS VARCHAR) || '%' AS positive_sentiment_pct,
       CAST(CAST((2 * ng * 1000 + v) // (2 * NULLIF(v, 0)) AS DECIMAL(38,0)) * 0.1 AS VARCHAR) || '%' AS negative_sentiment_pct,
       CAST(CAST((2 * nu * 1000 + v) // (2 * NULLIF(v, 0)) AS DECIMAL(38,0)) * 0.1 AS VARCHAR) || '%' AS neutral_sentiment_pct,
       active_days, min_call_count, max_call_count,
       CAST(sign(v) * ((2 * abs(v) * 100 + cn) // (2 * NULLIF(cn, 0))) AS DECIMAL(38,0)) * 0.01 AS avg_call_count
FROM g
ORDER BY csr_id NULLS LAST, m
