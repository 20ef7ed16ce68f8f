-- Each account's balance after every transaction.
WITH d AS (SELECT DISTINCT * FROM fact_transaction),
t AS (
    SELECT d.transaction_key, d.account_key, d.transaction_date_key,
           CASE WHEN upper(trim(d.transaction_type)) IN ('DEPOSIT', 'TRANSFER_IN') THEN coalesce(d.transaction_amount, 0)
                ELSE -coalesce(d.transaction_amount, 0) END AS v,
           coalesce(a.opening_balance, 0) AS ob
    FROM d JOIN dim_account a ON a.account_key = d.account_key
)
SELECT transaction_key, account_key,
       CAST(ob + sum(v) OVER (PARTITION BY account_key ORDER BY transaction_date_key, transaction_key
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_balance
FROM t
