-- Count, value and weekday share of each transaction type.
WITH t AS (
    SELECT CAST(dayofweek(CAST(try_strptime(CAST(transaction_date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS INT) AS day_of_week,
           coalesce(upper(trim(transaction_type)), 'UNKNOWN') AS transaction_type, transaction_amount
    FROM fact_transaction
), g AS (
    SELECT day_of_week, transaction_type, count(*) AS transaction_count, sum(transaction_amount) AS s FROM t GROUP BY ALL
)
SELECT day_of_week, strftime(DATE '2023-01-01' + day_of_week, '%a') AS day_name, transaction_type, transaction_count,
       CAST(s AS DECIMAL(38,2)) AS total_amount,
       CAST((2 * transaction_count * 10000 + sum(transaction_count) OVER (PARTITION BY day_of_week))
            // (2 * sum(transaction_count) OVER (PARTITION BY day_of_week)) AS DECIMAL(38,0)) * 0.01 AS share_pct
FROM g
