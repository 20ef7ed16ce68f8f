-- Transaction count, value and customers per fiscal quarter, fiscal years starting in April.
WITH d AS (
    SELECT CAST(try_strptime(CAST(transaction_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS dt, transaction_amount, customer_key
    FROM fact_transaction
)
SELECT CAST(CASE WHEN month(dt) >= 4 THEN year(dt) ELSE year(dt) - 1 END AS INT) AS fiscal_year,
       CAST((month(dt) + 8) % 12 // 3 + 1 AS INT) AS fiscal_quarter,
       count(*) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS total_amount,
       count(DISTINCT customer_key) AS unique_customers
FROM d GROUP BY 1, 2
