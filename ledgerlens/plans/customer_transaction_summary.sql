-- Totals, deposits, withdrawals and last activity per current customer, inside the calendar span.
WITH t AS (
    SELECT c.customer_id, c.first_name, c.last_name, c.city,
           coalesce(f.transaction_amount, 0) AS amt, upper(f.transaction_type) AS kind, f.transaction_date_key
    FROM fact_transaction f
    JOIN dim_customer c ON c.customer_key = f.customer_key
    WHERE coalesce(c.is_current, TRUE)
      AND f.transaction_date_key BETWEEN 20200101 AND 20261231
      AND try_strptime(CAST(f.transaction_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
), g AS (
    SELECT customer_id, first_name, last_name, city, count(*) AS n, sum(amt) AS s,
           max(transaction_date_key) AS last_key,
           sum(CASE WHEN kind = 'DEPOSIT' THEN amt ELSE 0 END) AS dep,
           sum(CASE WHEN kind = 'WITHDRAWAL' THEN amt ELSE 0 END) AS wdr
    FROM t GROUP BY ALL
)
SELECT customer_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name, city,
       n AS total_transactions, CAST(s AS DECIMAL(38,2)) AS total_transaction_amount,
       CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) * 1000000 + n) // (2 * n)) AS DECIMAL(38,0))
           * 0.00000001 AS avg_transaction_amount,
       CAST(strptime(CAST(last_key AS VARCHAR), '%Y%m%d') AS DATE) AS last_transaction_date,
       CAST(dep AS DECIMAL(38,2)) AS total_deposits, CAST(wdr AS DECIMAL(38,2)) AS total_withdrawals
FROM g
