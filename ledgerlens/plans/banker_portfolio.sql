-- Current clients, accounts and latest balances per current private banker.
WITH bal AS (
    SELECT account_key, account_balance_after_transaction AS b,
           row_number() OVER (PARTITION BY account_key ORDER BY transaction_date_key DESC, transaction_key DESC) AS rn
    FROM fact_transaction
), cl AS (
    SELECT customer_key, private_banker_key FROM dim_customer WHERE is_current AND private_banker_key IS NOT NULL
), g AS (
    SELECT cl.private_banker_key, count(DISTINCT cl.customer_key) AS client_count, count(DISTINCT a.account_key) AS account_count,
           sum(bal.b) AS total
    FROM cl LEFT JOIN dim_account a ON a.customer_key = cl.customer_key
    LEFT JOIN bal ON bal.account_key = a.account_key AND bal.rn = 1
    GROUP BY cl.private_banker_key
)
SELECT pb.banker_id, pb.full_name, coalesce(g.client_count, 0) AS client_count, coalesce(g.account_count, 0) AS account_count,
       CAST(g.total AS DECIMAL(38,2)) AS total_balance
FROM dim_private_banker pb LEFT JOIN g ON g.private_banker_key = pb.private_banker_key
WHERE pb.is_current
