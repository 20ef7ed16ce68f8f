-- Monthly portfolio utilization and its change from the previous calendar month.
WITH g AS (
    SELECT snapshot_date_key // 100 AS snapshot_month, CAST(sum(credit_card_balance) AS DECIMAL(38,2)) AS total_balance,
           CAST(sum(credit_limit) AS DECIMAL(38,2)) AS total_limit
    FROM fact_credit_card WHERE credit_limit > 0 GROUP BY 1
), u AS (
    SELECT *, CAST(sign(total_balance) * ((2 * CAST(abs(total_balance) * 100 AS HUGEINT) * 100000000 + CAST(total_limit * 100 AS HUGEINT))
                   // (2 * CAST(total_limit * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.00000001 AS utilization
    FROM g
)
SELECT u.snapshot_month, u.total_balance, u.total_limit, u.utilization, u.utilization - p.utilization AS change_from_previous
FROM u LEFT JOIN u p ON p.snapshot_month = CASE WHEN u.snapshot_month % 100 = 1 THEN u.snapshot_month - 89 ELSE u.snapshot_month - 1 END
ORDER BY u.snapshot_month
