-- Per card product over each card's latest snapshot up to 2025-10-31.
WITH l AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY snapshot_date_key DESC, card_snapshot_key DESC) AS rn
    FROM fact_credit_card WHERE snapshot_date_key <= 20251031
), d AS (
    SELECT product_key, minimum_payment_due, rewards_points,
           date_diff('day', CAST(try_strptime(CAST(last_payment_date_key AS VARCHAR), '%Y%m%d') AS DATE), DATE '2025-10-31') AS days
    FROM l WHERE rn = 1
), g AS (
    SELECT product_key, count(*) AS cards, sum(minimum_payment_due) AS due, sum(rewards_points) AS pts,
           sum(days) AS ds, count(days) AS dn
    FROM d GROUP BY product_key
)
SELECT product_key, cards, CAST(due AS DECIMAL(38,2)) AS total_minimum_due, CAST(pts AS BIGINT) AS total_rewards_points,
       CAST(sign(ds) * ((2 * abs(ds) * 100 + dn) // (2 * NULLIF(dn, 0))) AS DECIMAL(38,0)) * 0.01 AS avg_days_since_payment
FROM g
