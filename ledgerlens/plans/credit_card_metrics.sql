-- Utilization of every card snapshot.
SELECT card_id, customer_key, snapshot_date_key, credit_limit, credit_card_balance,
       CASE WHEN credit_limit > 0 AND credit_card_balance IS NOT NULL THEN
           CAST(sign(credit_card_balance)
                * ((2 * CAST(abs(credit_card_balance) * 100 AS HUGEINT) * 100000000 + CAST(credit_limit * 100 AS HUGEINT))
                   // (2 * CAST(credit_limit * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.00000001
       END AS credit_utilization_ratio,
       minimum_payment_due, rewards_points
FROM fact_credit_card
