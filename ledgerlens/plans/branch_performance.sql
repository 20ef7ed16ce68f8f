-- Transaction volume, value and distinct customers per branch with transactions.
WITH a AS (
    SELECT b.branch_id, b.branch_name, g.city_name, g.state_name, g.region_name, b.branch_type,
           count(*) AS total_transactions,
           sum(f.transaction_amount) AS s,
           count(f.transaction_amount) AS n,
           count(DISTINCT f.customer_key) AS unique_customers
    FROM fact_transaction f
    JOIN dim_branch b ON b.branch_key = f.branch_key
    LEFT JOIN dim_geography g ON g.geography_key = b.geography_key
    GROUP BY ALL
)
SELECT branch_id, branch_name, city_name, state_name, region_name, branch_type, total_transactions,
       CAST(s AS DECIMAL(38,2)) AS total_transaction_amount,
       CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) * 1000000 + n) // (2 * NULLIF(n, 0)))
            AS DECIMAL(38,0)) * 0.00000001 AS avg_transaction_amount,
       unique_customers
FROM a
