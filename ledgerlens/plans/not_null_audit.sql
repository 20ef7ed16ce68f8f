-- NULL count of every required column.
SELECT 'dim_geography' AS table_name, 'geography_key' AS column_name, count(*) FILTER (WHERE geography_key IS NULL) AS null_count FROM dim_geography
UNION ALL
SELECT 'dim_geography' AS table_name, 'city_name' AS column_name, count(*) FILTER (WHERE city_name IS NULL) AS null_count FROM dim_geography
UNION ALL
SELECT 'dim_branch' AS table_name, 'branch_key' AS column_name, count(*) FILTER (WHERE branch_key IS NULL) AS null_count FROM dim_branch
UNION ALL
SELECT 'dim_branch' AS table_name, 'branch_id' AS column_name, count(*) FILTER (WHERE branch_id IS NULL) AS null_count FROM dim_branch
UNION ALL
SELECT 'dim_product' AS table_name, 'product_key' AS column_name, count(*) FILTER (WHERE product_key IS NULL) AS null_count FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM dim_product
UNION ALL
SELECT 'dim_csr' AS table_name, 'csr_key' AS column_name, count(*) FILTER (WHERE csr_key IS NULL) AS null_count FROM dim_csr
UNION ALL
SELECT 'dim_csr' AS table_name, 'csr_id' AS column_name, count(*) FILTER (WHERE csr_id IS NULL) AS null_count FROM dim_csr
UNION ALL
SELECT 'dim_csr' AS table_name, 'full_name' AS column_name, count(*) FILTER (WHERE full_name IS NULL) AS null_count FROM dim_csr
UNION ALL
SELECT 'dim_private_banker' AS table_name, 'private_banker_key' AS column_name, count(*) FILTER (WHERE private_banker_key IS NULL) AS null_count FROM dim_private_banker
UNION ALL
SELECT 'dim_private_banker' AS table_name, 'banker_id' AS column_name, count(*) FILTER (WHERE banker_id IS NULL) AS null_count FROM dim_private_banker
UNION ALL
SELECT 'dim_private_banker' AS table_name, 'full_name' AS column_name, count(*) FILTER (WHERE full_name IS NULL) AS null_count FROM dim_private_banker
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_key' AS column_name, count(*) FILTER (WHERE customer_key IS NULL) AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM dim_customer
UNION ALL
SELECT 'dim_account' AS table_name, 'account_key' AS column_name, count(*) FILTER (WHERE account_key IS NULL) AS null_count FROM dim_account
UNION ALL
SELECT 'dim_account' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM dim_account
UNION ALL
SELECT 'fact_credit_card' AS table_name, 'card_snapshot_key' AS column_name, count(*) FILTER (WHERE card_snapshot_key IS NULL) AS null_count FROM fact_credit_card
UNION ALL
SELECT 'fact_credit_card' AS table_name, 'card_id' AS column_name, count(*) FILTER (WHERE card_id IS NULL) AS null_count FROM fact_credit_card
UNION ALL
SELECT 'fact_credit_card' AS table_name, 'customer_key' AS column_name, count(*) FILTER (WHERE customer_key IS NULL) AS null_count FROM fact_credit_card
UNION ALL
SELECT 'fact_credit_card' AS table_name, 'product_key' AS column_name, count(*) FILTER (WHERE product_key IS NULL) AS null_count FROM fact_credit_card
UNION ALL
SELECT 'fact_credit_card' AS table_name, 'snapshot_date_key' AS column_name, count(*) FILTER (WHERE snapshot_date_key IS NULL) AS null_count FROM fact_credit_card
UNION ALL
SELECT 'fact_credit_score' AS table_name, 'credit_score_key' AS column_name, count(*) FILTER (WHERE credit_score_key IS NULL) AS null_count FROM fact_credit_score
UNION ALL
SELECT 'fact_credit_score' AS table_name, 'customer_key' AS column_name, count(*) FILTER (WHERE customer_key IS NULL) AS null_count FROM fact_credit_score
UNION ALL
SELECT 'fact_csr_interaction' AS table_name, 'csr_interaction_key' AS column_name, count(*) FILTER (WHERE csr_interaction_key IS NULL) AS null_count FROM fact_csr_interaction
UNION ALL
SELECT 'fact_csr_interaction' AS table_name, 'csr_key' AS column_name, count(*) FILTER (WHERE csr_key IS NULL) AS null_count FROM fact_csr_interaction
UNION ALL
SELECT 'fact_csr_interaction' AS table_name, 'customer_key' AS column_name, count(*) FILTER (WHERE customer_key IS NULL) AS null_count FROM fact_csr_interaction
UNION ALL
SELECT 'fact_csr_interaction' AS table_name, 'interaction_date_key' AS column_name, count(*) FILTER (WHERE interaction_date_key IS NULL) AS null_count FROM fact_csr_interaction
UNION ALL
SELECT 'fact_csr_interaction' AS table_name, 'call_id' AS column_name, count(*) FILTER (WHERE call_id IS NULL) AS null_count FROM fact_csr_interaction
UNION ALL
SELECT 'fact_csr_interaction' AS table_name, 'call_datetime' AS column_name, count(*) FILTER (WHERE call_datetime IS NULL) AS null_count FROM fact_csr_interaction
