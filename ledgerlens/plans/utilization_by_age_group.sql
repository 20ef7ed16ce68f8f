-- Mean card utilization in four equal-count age groups of current customers' card snapshots.
WITH m AS (
    SELECT customer_key, card_id, snapshot_date_key,
           CASE WHEN credit_limit > 0 AND credit_card_balance IS NOT NULL THEN
               CAST(sign(credit_card_balance)
                    * ((2 * CAST(abs(credit_card_balance) * 100 AS HUGEINT) * 100000000 + CAST(credit_limit * 100 AS HUGEINT))
                       // (2 * CAST(credit_limit * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.00000001
           END AS ratio
    FROM fact_credit_card
), r AS (
    SELECT c.age, m.customer_key, m.card_id, m.snapshot_date_key, m.ratio
    FROM m JOIN dim_customer c ON c.customer_key = m.customer_key
    WHERE c.is_current AND c.age IS NOT NULL AND m.ratio IS NOT NULL
), b AS (
    SELECT *, ntile(4) OVER (ORDER BY age, customer_key, card_id, snapshot_date_key, ratio) AS bucket FROM r
), g AS (
    SELECT bucket, min(age) AS lo, max(age) AS hi, CAST(sum(ratio) * 100000000 AS HUGEINT) AS s8, count(*) AS n
    FROM b GROUP BY bucket
)
SELECT 'Ages ' || lo || '-' || hi AS age_group,
       CAST(CAST(sign(s8) * ((2 * abs(s8) + 100000 * n) // (2 * 100000 * n)) AS DECIMAL(38,0)) * 0.1 AS VARCHAR) || '%'
           AS avg_credit_utilization
FROM g ORDER BY bucket
