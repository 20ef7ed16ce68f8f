-- Values breaking their declared length, range or date-key form, and negative amounts.
SELECT DISTINCT * FROM (
SELECT DISTINCT 'stg_call_center_log', 'call_id', call_id, 'too_long' FROM stg_call_center_log WHERE length(call_id) > 50
UNION ALL
SELECT DISTINCT 'stg_call_center_log', 'rep_id', call_id, 'too_long' FROM stg_call_center_log WHERE length(rep_id) > 50
UNION ALL
SELECT DISTINCT 'stg_call_center_log', 'rep_name', call_id, 'too_long' FROM stg_call_center_log WHERE length(rep_name) > 100
UNION ALL
SELECT DISTINCT 'stg_call_center_log', 'customer_name', call_id, 'too_long' FROM stg_call_center_log WHERE length(customer_name) > 200
UNION ALL
SELECT DISTINCT 'stg_call_center_log', 'customer_email', call_id, 'too_long' FROM stg_call_center_log WHERE length(customer_email) > 255
UNION ALL
SELECT DISTINCT 'stg_call_center_log', 'call_description', call_id, 'too_long' FROM stg_call_center_log WHERE length(call_description) > 500
UNION ALL
SELECT DISTINCT 'fact_credit_score', 'credit_score', CAST(credit_score_key AS VARCHAR), 'out_of_range' FROM fact_credit_score WHERE credit_score NOT BETWEEN 0 AND 999
UNION ALL
SELECT DISTINCT 'fact_csr_interaction', 'call_count', CAST(csr_interaction_key AS VARCHAR), 'out_of_range' FROM fact_csr_interaction WHERE call_count NOT BETWEEN 0 AND 9
UNION ALL
SELECT DISTINCT 'fact_csr_interaction', 'positive_call_count', CAST(csr_interaction_key AS VARCHAR), 'out_of_range' FROM fact_csr_interaction WHERE positive_call_count NOT BETWEEN 0 AND 9
UNION ALL
SELECT DISTINCT 'fact_csr_interaction', 'neutral_call_count', CAST(csr_interaction_key AS VARCHAR), 'out_of_range' FROM fact_csr_interaction WHERE neutral_call_count NOT BETWEEN 0 AND 9
UNION ALL
SELECT DISTINCT 'fact_csr_interaction', 'negative_call_count', CAST(csr_interaction_key AS VARCHAR), 'out_of_range' FROM fact_csr_interaction WHERE negative_call_count NOT BETWEEN 0 AND 9
UNION ALL
SELECT DISTINCT 'fact_transaction', 'transaction_date_key', CAST(transaction_key AS VARCHAR), 'bad_date_key' FROM fact_transaction WHERE transaction_date_key IS NOT NULL AND try_strptime(lpad(CAST(transaction_date_key AS VARCHAR), 8, '0'), '%Y%m%d') IS NULL
UNION ALL
SELECT DISTINCT 'fact_credit_card', 'snapshot_date_key', CAST(card_snapshot_key AS VARCHAR), 'bad_date_key' FROM fact_credit_card WHERE snapshot_date_key IS NOT NULL AND try_strptime(lpad(CAST(snapshot_date_key AS VARCHAR), 8, '0'), '%Y%m%d') IS NULL
UNION ALL
SELECT DISTINCT 'fact_credit_card', 'payment_due_date_key', CAST(card_snapshot_key AS VARCHAR), 'bad_date_key' FROM fact_credit_card WHERE payment_due_date_key IS NOT NULL AND try_strptime(lpad(CAST(payment_due_date_key AS VARCHAR), 8, '0'), '%Y%m%d') IS NULL
UNION ALL
SELECT DISTINCT 'fact_credit_card', 'last_payment_date_key', CAST(card_snapshot_key AS VARCHAR), 'bad_date_key' FROM fact_credit_card WHERE last_payment_date_key IS NOT NULL AND try_strptime(lpad(CAST(last_payment_date_key AS VARCHAR), 8, '0'), '%Y%m%d') IS NULL
UNION ALL
SELECT DISTINCT 'fact_csr_interaction', 'interaction_date_key', CAST(csr_interaction_key AS VARCHAR), 'bad_date_key' FROM fact_csr_interaction WHERE interaction_date_key IS NOT NULL AND try_strptime(lpad(CAST(interaction_date_key AS VARCHAR), 8, '0'), '%Y%m%d') IS NULL
UNION ALL
SELECT DISTINCT 'fact_transaction', 'transaction_amount', CAST(transaction_key AS VARCHAR), 'negative_amount' FROM fact_transaction WHERE transaction_amount < 0
UNION ALL
SELECT DISTINCT 'fact_credit_card', 'credit_limit', CAST(card_snapshot_key AS VARCHAR), 'negative_amount' FROM fact_credit_card WHERE credit_limit < 0
UNION ALL
SELECT DISTINCT 'dim_account', 'opening_balance', CAST(account_key AS VARCHAR), 'negative_amount' FROM dim_account WHERE opening_balance < 0
) AS f(table_name, column_name, row_key, reason)
