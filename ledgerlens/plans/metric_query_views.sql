-- Bank balances and card utilization by private banker; an account counts once, whatever its customer's versions.
WITH latest AS (
    SELECT account_key, arg_max(coalesce(account_balance_after_transaction::VARCHAR, ''), (transaction_date_key, transaction_key)) AS balance
    FROM fact_transaction GROUP BY account_key
),
accounts AS (
    SELECT b.private_banker_key, count(*) AS accounts, sum(nullif(l.balance, '')::DECIMAL(18,2)) AS total_balance
    FROM latest l
    JOIN dim_account a USING (account_key)
    LEFT JOIN dim_customer c ON c.customer_key = a.customer_key
    LEFT JOIN dim_private_banker b USING (private_banker_key)
    WHERE a.customer_id IN (SELECT customer_id FROM dim_customer)
    GROUP BY ALL
),
cards AS (
    SELECT b.private_banker_key, count(*) AS card_snapshots,
           avg(round(CASE WHEN f.credit_limit > 0 THEN f.credit_card_balance::DOUBLE / f.credit_limit::DOUBLE END, 8)) AS avg_utilization
    FROM fact_credit_card f LEFT JOIN dim_customer c USING (customer_key) LEFT JOIN dim_private_banker b USING (private_banker_key)
    GROUP BY ALL
)
SELECT coalesce(a.private_banker_key, c.private_banker_key) AS private_banker_key, coalesce(a.accounts, 0) AS accounts,
       a.total_balance::DECIMAL(38,2) AS total_balance, coalesce(c.card_snapshots, 0) AS card_snapshots, c.avg_utilization
FROM accounts a FULL JOIN cards c ON a.private_banker_key IS NOT DISTINCT FROM c.private_banker_key
