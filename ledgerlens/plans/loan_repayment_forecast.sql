-- Instalments due on approved loans from November 2025 on, month by month through each loan's whole schedule.
WITH RECURSIVE loans AS (
    SELECT loan_key, (approval_date_key // 10000) * 12 + approval_date_key // 100 % 100 - 1 AS start, loan_amount::DOUBLE AS amount,
           interest_rate::DOUBLE / 1200 AS rate, loan_term_months AS n
    FROM fact_loan
    WHERE lower(trim(loan_status, ' ')) = 'approved' AND loan_amount > 0 AND loan_term_months > 0
      AND interest_rate IS NOT NULL AND approval_date_key IS NOT NULL
),
terms AS (SELECT *, CASE WHEN rate = 0 THEN amount / n ELSE amount * rate / (1 - (1 + rate) ** (-n)) END AS instalment FROM loans),
schedule AS (
    SELECT loan_key, start, rate, n, instalment, 0::BIGINT AS k, 0::DOUBLE AS principal, 0::DOUBLE AS interest, amount AS balance FROM terms
    UNION ALL
    SELECT loan_key, start, rate, n, instalment, k + 1, instalment - balance * rate, balance * rate, balance - (instalment - balance * rate)
    FROM schedule WHERE k < n
)
SELECT ((start + k) // 12 * 100 + (start + k) % 12 + 1)::BIGINT AS due_month, count(*) AS instalments, round(sum(principal), 2) AS principal_due,
       round(sum(interest), 2) AS interest_due, abs(round(sum(balance), 2)) AS balance_after
FROM schedule WHERE k > 0 AND start + k >= 2025 * 12 + 10 GROUP BY start + k
