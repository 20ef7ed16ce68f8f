-- Accounts and the money they hold at each month's end, by account type.
WITH ends AS (
    SELECT account_key, transaction_date_key // 100 AS month, account_balance_after_transaction AS balance
    FROM fact_transaction
    QUALIFY row_number() OVER (PARTITION BY account_key, transaction_date_key // 100 ORDER BY transaction_date_key DESC, transaction_key DESC) = 1
),
span AS (SELECT min(month) AS a, max(month) AS b FROM ends),
months AS (
    SELECT year(d) * 100 + month(d) AS month
    FROM (SELECT unnest(generate_series(make_date(a // 100, a % 100, 1)::TIMESTAMP, make_date(b // 100, b % 100, 1)::TIMESTAMP, INTERVAL 1 MONTH)) AS d FROM span)
),
standing AS (
    SELECT m.month, e.account_key, e.balance FROM months m JOIN ends e ON e.month <= m.month
    QUALIFY row_number() OVER (PARTITION BY m.month, e.account_key ORDER BY e.month DESC) = 1
)
SELECT month::BIGINT AS balance_month, upper(trim(a.account_type)) AS account_type, count(*) AS accounts, sum(balance)::DECIMAL(38,2) AS total_balance
FROM standing LEFT JOIN dim_account a USING (account_key) GROUP BY ALL
