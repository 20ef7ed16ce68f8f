-- Each credit score reading with the previous score and category.
SELECT credit_score_key, customer_key, score_date, credit_score,
       lag(credit_score) OVER w AS prev_score, lag(credit_risk_category) OVER w AS prev_category,
       credit_score - lag(credit_score) OVER w AS score_change
FROM fact_credit_score WHERE score_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_key ORDER BY score_date, credit_score_key)
