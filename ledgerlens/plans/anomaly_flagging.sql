-- Transactions flagged when more than three sample deviations from their customer's mean.
WITH d AS (SELECT DISTINCT transaction_key, customer_key, transaction_amount FROM fact_transaction),
s AS (
    SELECT customer_key, avg(CAST(transaction_amount AS DOUBLE)) AS group_mean,
           stddev_samp(CAST(transaction_amount AS DOUBLE)) AS group_stddev
    FROM d GROUP BY customer_key
)
SELECT d.transaction_key, d.customer_key, d.transaction_amount, s.group_mean, s.group_stddev,
       coalesce(s.group_stddev > 0 AND abs(CAST(d.transaction_amount AS DOUBLE) - s.group_mean) > 3 * s.group_stddev, FALSE)
           AS is_anomaly
FROM d JOIN s ON s.customer_key = d.customer_key
