-- Transaction totals at city, state, region and overall level.
WITH t AS (
    SELECT g.region_name, g.state_name, g.city_name, f.customer_key, f.transaction_amount
    FROM fact_transaction f JOIN dim_branch b ON b.branch_key = f.branch_key
    LEFT JOIN dim_geography g ON g.geography_key = b.geography_key
)
SELECT 'city' AS level, region_name, state_name, city_name, count(*) AS transaction_count,
       CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS total_amount, count(DISTINCT customer_key) AS unique_customers
FROM t GROUP BY region_name, state_name, city_name
UNION ALL
SELECT 'state', region_name, state_name, NULL, count(*), CAST(sum(transaction_amount) AS DECIMAL(38,2)), count(DISTINCT customer_key)
FROM t GROUP BY region_name, state_name
UNION ALL
SELECT 'region', region_name, NULL, NULL, count(*), CAST(sum(transaction_amount) AS DECIMAL(38,2)), count(DISTINCT customer_key)
FROM t GROUP BY region_name
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), CAST(sum(transaction_amount) AS DECIMAL(38,2)), count(DISTINCT customer_key) FROM t
