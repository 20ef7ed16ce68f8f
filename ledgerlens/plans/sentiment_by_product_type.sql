-- Call sentiment shares by card product held.
WITH h AS (SELECT DISTINCT customer_key, product_key FROM fact_credit_card),
g AS (
    SELECT p.product_name, sum(f.call_count) AS calls, count(DISTINCT f.customer_key) AS callers,
           sum(f.positive_call_count) AS po, sum(f.negative_call_count) AS ne, sum(f.neutral_call_count) AS nu
    FROM fact_csr_interaction f JOIN h ON h.customer_key = f.customer_key
    JOIN dim_product p ON p.product_key = h.product_key
    GROUP BY p.product_name
)
SELECT product_name, CAST(calls AS BIGINT) AS calls, callers, CAST((2 * po * 10000 + calls) // (2 * NULLIF(calls, 0)) AS DECIMAL(38,0)) * 0.01 AS positive_pct, CAST((2 * ne * 10000 + calls) // (2 * NULLIF(calls, 0)) AS DECIMAL(38,0)) * 0.01 AS negative_pct,
       CAST((2 * nu * 10000 + calls) // (2 * NULLIF(calls, 0)) AS DECIMAL(38,0)) * 0.01 AS neutral_pct
FROM g
