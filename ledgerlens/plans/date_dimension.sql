-- The calendar covering every real date that transactions, card snapshots, service interactions and credit scores are keyed on.
WITH keys AS (
    SELECT transaction_date_key AS k FROM fact_transaction
    UNION ALL SELECT snapshot_date_key FROM fact_credit_card
    UNION ALL SELECT interaction_date_key FROM fact_csr_interaction
),
days AS (
    SELECT CAST(try_strptime(CAST(k AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM keys
    WHERE k BETWEEN 10000101 AND 99991231
    UNION ALL SELECT score_date FROM fact_credit_score
),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM days),
cal AS (SELECT CAST(g AS DATE) AS d FROM span, generate_series(lo, hi, INTERVAL 1 DAY) t(g) WHERE lo IS NOT NULL)
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, d AS date_value,
       CAST(year(d) AS BIGINT) AS year, CAST(quarter(d) AS BIGINT) AS quarter, CAST(month(d) AS BIGINT) AS month,
       strftime(d, '%b') AS month_name, CAST(day(d) AS BIGINT) AS day, CAST(dayofweek(d) AS BIGINT) AS day_of_week,
       strftime(d, '%a') AS day_name, CAST(weekofyear(d) AS BIGINT) AS week_of_year,
       dayofweek(d) IN (0, 6) AS is_weekend,
       (month(d) * 100 + day(d)) IN (101, 704, 1225) AS is_holiday,
       CAST(year(d) - CASE WHEN month(d) < 4 THEN 1 ELSE 0 END AS BIGINT) AS fiscal_year,
       CAST((month(d) + 8) % 12 // 3 + 1 AS BIGINT) AS fiscal_quarter
FROM cal ORDER BY date_key
