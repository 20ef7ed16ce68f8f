-- Current accounts and opening balances by account type and opening year.
WITH g AS (
    SELECT upper(trim(account_type)) AS account_type, CAST(year(date_of_account_opening) AS INT) AS opening_year,
           count(*) AS account_count, sum(opening_balance) AS s, count(opening_balance) AS n
    FROM dim_account WHERE is_current GROUP BY 1, 2
)
SELECT account_type, opening_year, account_count, CAST(s AS DECIMAL(38,2)) AS total_opening_balance,
       CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) + n) // (2 * NULLIF(n, 0))) AS DECIMAL(38,0)) * 0.01 AS avg_opening_balance
FROM g
