-- Current customers holding each card product.
WITH c AS (SELECT DISTINCT customer_key FROM dim_customer WHERE is_current),
h AS (SELECT DISTINCT customer_key, product_key FROM fact_credit_card),
n AS (SELECT count(*) AS total FROM c),
k AS (SELECT h.product_key, count(DISTINCT h.customer_key) AS holders FROM h JOIN c ON c.customer_key = h.customer_key GROUP BY 1)
SELECT p.product_key, p.product_name, coalesce(k.holders, 0) AS holders,
       CAST((2 * coalesce(k.holders, 0) * 10000 + n.total) // (2 * NULLIF(n.total, 0)) AS DECIMAL(38,0)) * 0.01 AS holder_pct
FROM dim_product p CROSS JOIN n LEFT JOIN k ON k.product_key = p.product_key
WHERE p.product_type = 'CREDIT_CARD'
