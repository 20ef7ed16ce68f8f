-- Transactions of 2025 by branch region and account type: count, value and distinct customers.
SELECT g.region_name, a.account_type, count(*) AS transaction_count,
       CAST(sum(f.transaction_amount) AS DECIMAL(38,2)) AS total_amount, count(DISTINCT f.customer_key) AS unique_customers
FROM fact_transaction f
LEFT JOIN dim_branch b ON b.branch_key = f.branch_key
LEFT JOIN dim_geography g ON g.geography_key = b.geography_key
LEFT JOIN dim_account a ON a.account_key = f.account_key
WHERE f.transaction_date_key BETWEEN 20250101 AND 20251231
GROUP BY g.region_name, a.account_type
