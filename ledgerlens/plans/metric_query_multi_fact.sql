-- Monthly transactions, calls and card snapshots side by side, each fact aggregated on its own.
WITH t AS (
    SELECT transaction_date_key // 100 AS month, count(*) AS n, sum(transaction_amount) AS s
    FROM fact_transaction WHERE try_strptime(CAST(transaction_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL GROUP BY 1
), c AS (
    SELECT interaction_date_key // 100 AS month, sum(call_count) AS calls
    FROM fact_csr_interaction WHERE try_strptime(CAST(interaction_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL GROUP BY 1
), k AS (
    SELECT snapshot_date_key // 100 AS month, count(*) AS n, sum(credit_card_balance) AS s
    FROM fact_credit_card WHERE try_strptime(CAST(snapshot_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL GROUP BY 1
)
SELECT CAST(coalesce(t.month, c.month, k.month) AS BIGINT) AS month, coalesce(t.n, 0) AS transaction_count,
       CAST(t.s AS DECIMAL(38,2)) AS transaction_amount, CAST(coalesce(c.calls, 0) AS BIGINT) AS call_count,
       coalesce(k.n, 0) AS card_snapshots, CAST(k.s AS DECIMAL(38,2)) AS card_balance
FROM t FULL JOIN c ON c.month = t.month FULL JOIN k ON k.month = coalesce(t.month, c.month)
