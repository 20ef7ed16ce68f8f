-- Daily count, share and mean amount of flagged transactions, by UTC day of creation.
WITH d AS (
    SELECT CAST(CAST(created_timestamp AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) AS transaction_date,
           count(*) AS total_transactions,
           count(*) FILTER (WHERE anomaly_flag) AS anomalous_transactions,
           sum(transaction_amount) FILTER (WHERE anomaly_flag) AS s,
           count(transaction_amount) FILTER (WHERE anomaly_flag) AS n
    FROM fact_transaction
    GROUP BY 1
)
SELECT transaction_date, total_transactions, anomalous_transactions,
       CAST((2 * anomalous_transactions * 10000 + total_transactions) // (2 * total_transactions)
            AS DECIMAL(38,0)) * 0.01 AS anomaly_percentage,
       CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) * 1000000 + n) // (2 * NULLIF(n, 0)))
            AS DECIMAL(38,0)) * 0.00000001 AS avg_anomaly_amount
FROM d
ORDER BY transaction_date DESC
