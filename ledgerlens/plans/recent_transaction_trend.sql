-- Volume, value and customers for May to October 2025 with month-on-month value growth.
WITH m AS (SELECT CAST(d AS DATE) AS month_start FROM range(DATE '2025-05-01', DATE '2025-11-01', INTERVAL 1 MONTH) t(d)),
g AS (
    SELECT CAST(date_trunc('month', CAST(try_strptime(CAST(transaction_date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE) AS month_start,
           count(*) AS n, sum(transaction_amount) AS s, count(DISTINCT customer_key) AS u
    FROM fact_transaction WHERE transaction_date_key BETWEEN 20250501 AND 20251031
    GROUP BY 1
), j AS (
    SELECT m.month_start, coalesce(g.n, 0) AS transaction_count, CAST(g.s AS DECIMAL(38,2)) AS total_amount,
           coalesce(g.u, 0) AS unique_customers, lag(g.s) OVER (ORDER BY m.month_start) AS p
    FROM m LEFT JOIN g ON g.month_start = m.month_start
)
SELECT month_start, transaction_count, total_amount, unique_customers,
       CASE WHEN p <> 0 THEN
           CAST(sign(total_amount - p) * ((2 * CAST(abs(total_amount - p) * 100 AS HUGEINT) * 10000 + CAST(abs(p) * 100 AS HUGEINT))
                // (2 * CAST(abs(p) * 100 AS HUGEINT))) * sign(p) AS DECIMAL(38,0)) * 0.01 END AS growth_pct
FROM j ORDER BY month_start
