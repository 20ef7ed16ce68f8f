WITH readings AS (
    SELECT customer_key, lower(trim(arg_max(coalesce(credit_risk_category, ''), (score_date, credit_score_key)))) AS risk_category
    FROM fact_credit_score
    WHERE score_date <= DATE '2025-10-31'
    GROUP BY customer_key
)
SELECT product_category, lower(trim(loan_status)) AS loan_status, nullif(risk_category, '') AS risk_category,
       count(*) AS loan_count,
       CAST(sum(loan_amount) AS DECIMAL(38, 2)) AS total_principal,
       CAST(sum(loan_amount * interest_rate) AS DOUBLE)
           / nullif(CAST(sum(loan_amount) FILTER (interest_rate IS NOT NULL) AS DOUBLE), 0) AS weighted_rate,
       avg(loan_term_months) AS mean_term_months
FROM fact_loan
LEFT JOIN readings USING (customer_key)
LEFT JOIN dim_product USING (product_key)
GROUP BY ALL
