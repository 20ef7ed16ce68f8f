-- Active branches, volume, value and distinct customers per region and state.
WITH g AS (
    SELECT geo.region_name, geo.state_name, count(DISTINCT f.branch_key) AS branch_count,
           count(*) AS total_transactions, sum(f.transaction_amount) AS s, count(f.transaction_amount) AS n,
           count(DISTINCT f.customer_key) AS unique_customers
    FROM fact_transaction f
    JOIN dim_branch b ON b.branch_key = f.branch_key
    LEFT JOIN dim_geography geo ON geo.geography_key = b.geography_key
    GROUP BY 1, 2
)
SELECT region_name, state_name, branch_count, total_transactions, CAST(s AS DECIMAL(38,2)) AS total_transaction_amount,
       CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) * 1000000 + n) // (2 * NULLIF(n, 0))) AS DECIMAL(38,0))
           * 0.00000001 AS avg_transaction_amount,
       unique_customers
FROM g ORDER BY region_name NULLS LAST, state_name NULLS LAST
