-- Monthly loans and credit scores by the specialization of the customer's private banker, each fact counted on its own.
WITH bankers AS (
    SELECT c.customer_key, b.specialization
    FROM dim_customer c LEFT JOIN dim_private_banker b USING (private_banker_key)
),
loans AS (
    SELECT f.approval_date_key // 100 AS month, b.specialization, count(*) AS loan_count, sum(f.loan_amount) AS loan_amount
    FROM fact_loan f LEFT JOIN bankers b USING (customer_key) GROUP BY ALL
),
scores AS (
    SELECT year(f.score_date) * 100 + month(f.score_date) AS month, b.specialization,
           count(f.credit_score) AS score_count, avg(f.credit_score) AS avg_credit_score
    FROM fact_credit_score f LEFT JOIN bankers b USING (customer_key) GROUP BY ALL
)
SELECT coalesce(l.month, s.month)::BIGINT AS month, coalesce(l.specialization, s.specialization) AS specialization,
       coalesce(l.loan_count, 0) AS loan_count, l.loan_amount::DECIMAL(38,2) AS loan_amount,
       coalesce(s.score_count, 0) AS score_count, s.avg_credit_score
FROM loans l FULL JOIN scores s
    ON l.month IS NOT DISTINCT FROM s.month AND l.specialization IS NOT DISTINCT FROM s.specialization
