-- Primary and unique key values held by more than one row.
SELECT 'dim_geography' AS table_name, 'geography_key' AS column_name, CAST(geography_key AS VARCHAR) AS key_value, count(*) AS occurrences FROM dim_geography WHERE geography_key IS NOT NULL GROUP BY geography_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_branch' AS table_name, 'branch_key' AS column_name, CAST(branch_key AS VARCHAR) AS key_value, count(*) AS occurrences FROM dim_branch WHERE branch_key IS NOT NULL GROUP BY branch_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_branch' AS table_name, 'branch_id' AS column_name, CAST(branch_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM dim_branch WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_product' AS table_name, 'product_key' AS column_name, CAST(product_key AS VARCHAR) AS key_value, count(*) AS occurrences FROM dim_product WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_csr' AS table_name, 'csr_key' AS column_name, CAST(csr_key AS VARCHAR) AS key_value, count(*) AS occurrences FROM dim_csr WHERE csr_key IS NOT NULL GROUP BY csr_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_private_banker' AS table_name, 'private_banker_key' AS column_name, CAST(private_banker_key AS VARCHAR) AS key_value, count(*) AS occurrences FROM dim_private_banker WHERE private_banker_key IS NOT NULL GROUP BY private_banker_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_key' AS column_name, CAST(customer_key AS VARCHAR) AS key_value, count(*) AS occurrences FROM dim_customer WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_account' AS table_name, 'account_key' AS column_name, CAST(account_key AS VARCHAR) AS key_value, count(*) AS occurrences FROM dim_account WHERE account_key IS NOT NULL GROUP BY account_key HAVING count(*) > 1
UNION ALL
SELECT 'fact_transaction' AS table_name, 'transaction_key' AS column_name, CAST(transaction_key AS VARCHAR) AS key_value, count(*) AS occurrences FROM fact_transaction WHERE transaction_key IS NOT NULL GROUP BY transaction_key HAVING count(*) > 1
UNION ALL
SELECT 'fact_credit_card' AS table_name, 'card_snapshot_key' AS column_name, CAST(card_snapshot_key AS VARCHAR) AS key_value, count(*) AS occurrences FROM fact_credit_card WHERE card_snapshot_key IS NOT NULL GROUP BY card_snapshot_key HAVING count(*) > 1
UNION ALL
SELECT 'fact_credit_score' AS table_name, 'credit_score_key' AS column_name, CAST(credit_score_key AS VARCHAR) AS key_value, count(*) AS occurrences FROM fact_credit_score WHERE credit_score_key IS NOT NULL GROUP BY credit_score_key HAVING count(*) > 1
UNION ALL
SELECT 'fact_csr_interaction' AS table_name, 'csr_interaction_key' AS column_name, CAST(csr_interaction_key AS VARCHAR) AS key_value, count(*) AS occurrences FROM fact_csr_interaction WHERE csr_interaction_key IS NOT NULL GROUP BY csr_interaction_key HAVING count(*) > 1
