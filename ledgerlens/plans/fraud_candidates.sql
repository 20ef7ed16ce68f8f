-- Customers with at least two source-flagged transactions.
WITH d AS (SELECT DISTINCT * FROM fact_transaction),
g AS (
    SELECT customer_key, count(*) AS total_count, count(*) FILTER (WHERE anomaly_flag) AS flagged_count,
           sum(transaction_amount) FILTER (WHERE anomaly_flag) AS flagged_amount,
           max(transaction_date_key) FILTER (WHERE anomaly_flag) AS last_key
    FROM d GROUP BY customer_key
)
SELECT customer_key, total_count, flagged_count,
       CAST((2 * flagged_count * 10000 + total_count) // (2 * total_count) AS DECIMAL(38,0)) * 0.0001 AS flagged_share,
       CAST(flagged_amount AS DECIMAL(38,2)) AS flagged_amount,
       CAST(try_strptime(CAST(last_key AS VARCHAR), '%Y%m%d') AS DATE) AS last_flagged_date
FROM g WHERE flagged_count >= 2
