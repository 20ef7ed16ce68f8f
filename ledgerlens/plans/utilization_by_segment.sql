-- Age segments ranked by mean utilization of each card's latest snapshot.
WITH l AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY snapshot_date_key DESC, card_snapshot_key DESC) AS rn
    FROM fact_credit_card
), r AS (
    SELECT l.customer_key, CASE WHEN credit_limit > 0 AND credit_card_balance IS NOT NULL THEN CAST(sign(credit_card_balance) * ((2 * CAST(abs(credit_card_balance) * 100 AS HUGEINT) * 100000000 + CAST(credit_limit * 100 AS HUGEINT)) // (2 * CAST(credit_limit * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.00000001 END AS ratio
    FROM l WHERE rn = 1
), s AS (
    SELECT CASE WHEN c.age < 18 THEN '<18' WHEN c.age < 30 THEN '18-29' WHEN c.age < 45 THEN '30-44'
                WHEN c.age < 60 THEN '45-59' ELSE '60+' END AS segment, r.ratio
    FROM r JOIN dim_customer c ON c.customer_key = r.customer_key
    WHERE r.ratio IS NOT NULL AND c.age IS NOT NULL
), g AS (
    SELECT segment, count(*) AS cards, CAST(sum(ratio) * 100000000 AS HUGEINT) AS s8 FROM s GROUP BY segment
), a AS (
    SELECT segment, cards, CAST(sign(s8) * ((2 * abs(s8) + cards) // (2 * cards)) AS DECIMAL(38,0)) * 0.00000001 AS avg_utilization
    FROM g
)
SELECT *, CAST(dense_rank() OVER (ORDER BY avg_utilization DESC) AS INT) AS segment_rank FROM a
