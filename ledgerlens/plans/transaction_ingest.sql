-- Deduplicated, normalised transactions without the quarantined rows.
WITH d AS (SELECT DISTINCT * FROM fact_transaction),
n AS (
    SELECT transaction_key, transaction_id, customer_key, account_key, branch_key, transaction_date_key,
           transaction_amount, account_balance_after_transaction, upper(trim(transaction_type)) AS transaction_type,
           anomaly_flag, created_timestamp,
           CAST(try_strptime(CAST(transaction_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS transaction_date
    FROM d
)
SELECT * FROM n
WHERE transaction_amount IS NOT NULL AND transaction_amount >= 0 AND branch_key IS NOT NULL AND transaction_type IS NOT NULL
