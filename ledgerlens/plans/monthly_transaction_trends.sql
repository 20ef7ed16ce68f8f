-- Volume, value and distinct customers per calendar month inside the calendar span.
WITH g AS (
    SELECT transaction_date_key // 10000 AS year, transaction_date_key // 100 % 100 AS month,
           count(*) AS transaction_count, sum(transaction_amount) AS s, count(transaction_amount) AS n,
           count(DISTINCT customer_key) AS unique_customers
    FROM fact_transaction
    WHERE transaction_date_key BETWEEN 20200101 AND 20261231
      AND try_strptime(CAST(transaction_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
    GROUP BY 1, 2
)
SELECT year, month, strftime(make_date(2000, CAST(month AS INT), 1), '%b') AS month_name, transaction_count,
       CAST(s AS DECIMAL(38,2)) AS total_amount,
       CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) * 1000000 + n) // (2 * NULLIF(n, 0))) AS DECIMAL(38,0))
           * 0.00000001 AS avg_amount,
       unique_customers
FROM g ORDER BY year, month
