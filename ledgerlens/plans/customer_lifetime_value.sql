-- Historical value per customer at a one-percent margin.
WITH d AS (SELECT DISTINCT * FROM fact_transaction),
g AS (
    SELECT customer_key, CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(38,2)) AS total_amount,
           min(transaction_date_key) AS f, max(transaction_date_key) AS l,
           count(DISTINCT transaction_date_key // 100) AS active_months
    FROM d GROUP BY customer_key
), v AS (
    SELECT *, CAST(round(total_amount * 0.01, 2) AS DECIMAL(38,2)) AS lifetime_value FROM g
)
SELECT customer_key, total_amount, lifetime_value,
       CAST(try_strptime(CAST(f AS VARCHAR), '%Y%m%d') AS DATE) AS first_date,
       CAST(try_strptime(CAST(l AS VARCHAR), '%Y%m%d') AS DATE) AS last_date, active_months,
       CAST(sign(lifetime_value) * ((2 * CAST(abs(lifetime_value) * 100 AS HUGEINT) + active_months) // (2 * active_months))
            AS DECIMAL(38,0)) * 0.01 AS value_per_active_month
FROM v
