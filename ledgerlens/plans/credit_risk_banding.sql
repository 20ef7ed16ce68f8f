-- Risk band of each credit score reading and its agreement with the stored category.
WITH b AS (
    SELECT credit_score_key, credit_score, credit_risk_category,
           CASE WHEN credit_score IS NULL THEN NULL WHEN credit_score >= 800 THEN 'Excellent'
                WHEN credit_score >= 740 THEN 'Very Good' WHEN credit_score >= 670 THEN 'Good'
                WHEN credit_score >= 580 THEN 'Fair' ELSE 'Poor' END AS risk_band
    FROM fact_credit_score
)
SELECT credit_score_key, credit_score, risk_band, upper(trim(credit_risk_category)) = upper(risk_band) AS category_matches
FROM b
