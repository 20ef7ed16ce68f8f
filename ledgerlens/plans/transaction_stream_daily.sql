-- Daily distinct transactions, amount totals and flagged counts.
WITH d AS (SELECT DISTINCT transaction_key, transaction_date_key, transaction_amount, anomaly_flag FROM fact_transaction)
SELECT transaction_date_key, count(*) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS total_amount,
       count(*) FILTER (WHERE anomaly_flag) AS flagged_count
FROM d WHERE transaction_date_key IS NOT NULL GROUP BY transaction_date_key
