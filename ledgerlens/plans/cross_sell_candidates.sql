-- Products a current customer does not hold and whose minimum score they meet.
WITH c AS (SELECT DISTINCT customer_key FROM dim_customer WHERE is_current),
s AS (
    SELECT customer_key, credit_score,
           row_number() OVER (PARTITION BY customer_key ORDER BY score_date DESC, credit_score_key DESC) AS rn
    FROM fact_credit_score WHERE score_date <= DATE '2025-10-31' AND credit_score IS NOT NULL
),
h AS (SELECT DISTINCT customer_key, product_key FROM fact_credit_card)
SELECT c.customer_key, p.product_key, p.product_name, s.credit_score AS latest_score
FROM c JOIN s ON s.customer_key = c.customer_key AND s.rn = 1
JOIN dim_product p ON p.product_type IN ('CREDIT_CARD', 'LOAN') AND p.min_credit_score IS NOT NULL
                  AND s.credit_score >= p.min_credit_score
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.customer_key = c.customer_key AND h.product_key = p.product_key)
