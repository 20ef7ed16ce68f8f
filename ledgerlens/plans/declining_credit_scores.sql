-- Customers whose latest score up to 2025-10-31 is below the one before.
WITH r AS (
    SELECT customer_key, score_date, credit_score,
           row_number() OVER (PARTITION BY customer_key ORDER BY score_date DESC, credit_score_key DESC) AS rn
    FROM fact_credit_score
    WHERE score_date IS NOT NULL AND score_date <= DATE '2025-10-31' AND credit_score IS NOT NULL
)
SELECT a.customer_key, a.score_date AS latest_date, a.credit_score AS latest_score, b.credit_score AS previous_score,
       b.credit_score - a.credit_score AS score_drop
FROM r a JOIN r b ON a.customer_key = b.customer_key AND a.rn = 1 AND b.rn = 2
WHERE b.credit_score - a.credit_score >= 1
