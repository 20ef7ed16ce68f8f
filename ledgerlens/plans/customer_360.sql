-- One profile per current customer, over all versions of the customer.
WITH ids AS (SELECT customer_key, customer_id FROM dim_customer),
balances AS (
    SELECT * FROM fact_transaction
    QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY transaction_date_key DESC, transaction_key DESC) = 1
),
cards AS (
    SELECT * FROM fact_credit_card
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY snapshot_date_key DESC, card_snapshot_key DESC) = 1
),
scores AS (
    SELECT customer_id, credit_score FROM fact_credit_score JOIN ids USING (customer_key) WHERE score_date <= DATE '2025-10-31'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY score_date DESC, credit_score_key DESC) = 1
),
a AS (SELECT i.customer_id, count(*) AS n FROM dim_account d JOIN ids i USING (customer_key) WHERE d.is_current GROUP BY 1),
b AS (
    SELECT i.customer_id, sum(account_balance_after_transaction) AS n
    FROM balances t JOIN dim_account d USING (account_key) JOIN ids i ON i.customer_key = d.customer_key GROUP BY 1
),
c AS (SELECT customer_id, sum(credit_card_balance) AS n FROM cards JOIN ids USING (customer_key) GROUP BY 1),
l AS (SELECT customer_id, sum(loan_amount) AS n FROM fact_loan JOIN ids USING (customer_key) WHERE lower(trim(loan_status)) = 'approved' GROUP BY 1),
t AS (
    SELECT customer_id, count(DISTINCT transaction_key) AS n FROM fact_transaction JOIN ids USING (customer_key)
    WHERE transaction_date_key BETWEEN 20241101 AND 20251031 GROUP BY 1
),
k AS (SELECT customer_id, count(*) AS n FROM fact_csr_interaction JOIN ids USING (customer_key) WHERE interaction_date_key BETWEEN 20241101 AND 20251031 GROUP BY 1),
f AS (SELECT customer_id, count(*) AS n FROM fact_feedback JOIN ids USING (customer_key) WHERE lower(trim(resolution_status)) = 'pending' GROUP BY 1)
SELECT x.customer_id, coalesce(a.n, 0) AS account_count, coalesce(b.n, 0)::DECIMAL(38,2) AS bank_balance, coalesce(c.n, 0)::DECIMAL(38,2) AS card_balance,
       coalesce(l.n, 0)::DECIMAL(38,2) AS loan_amount, s.credit_score, coalesce(t.n, 0) AS transactions, coalesce(k.n, 0) AS calls, coalesce(f.n, 0) AS open_feedback
FROM (SELECT DISTINCT customer_id FROM dim_customer WHERE is_current) x
LEFT JOIN a USING (customer_id) LEFT JOIN b USING (customer_id) LEFT JOIN c USING (customer_id) LEFT JOIN l USING (customer_id)
LEFT JOIN scores s USING (customer_id) LEFT JOIN t USING (customer_id) LEFT JOIN k USING (customer_id) LEFT JOIN f USING (customer_id)
