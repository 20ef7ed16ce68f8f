-- Reference values without a parent row, for every declared relationship.
SELECT 'dim_branch' AS child_table, 'geography_key' AS child_column, CAST(c.geography_key AS BIGINT) AS key_value, count(*) AS orphan_rows FROM dim_branch c WHERE c.geography_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_geography p WHERE p.geography_key = c.geography_key) GROUP BY c.geography_key
UNION ALL
SELECT 'dim_private_banker' AS child_table, 'branch_key' AS child_column, CAST(c.branch_key AS BIGINT) AS key_value, count(*) AS orphan_rows FROM dim_private_banker c WHERE c.branch_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_branch p WHERE p.branch_key = c.branch_key) GROUP BY c.branch_key
UNION ALL
SELECT 'dim_customer' AS child_table, 'private_banker_key' AS child_column, CAST(c.private_banker_key AS BIGINT) AS key_value, count(*) AS orphan_rows FROM dim_customer c WHERE c.private_banker_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_private_banker p WHERE p.private_banker_key = c.private_banker_key) GROUP BY c.private_banker_key
UNION ALL
SELECT 'dim_account' AS child_table, 'customer_key' AS child_column, CAST(c.customer_key AS BIGINT) AS key_value, count(*) AS orphan_rows FROM dim_account c WHERE c.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer p WHERE p.customer_key = c.customer_key) GROUP BY c.customer_key
UNION ALL
SELECT 'fact_credit_card' AS child_table, 'customer_key' AS child_column, CAST(c.customer_key AS BIGINT) AS key_value, count(*) AS orphan_rows FROM fact_credit_card c WHERE c.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer p WHERE p.customer_key = c.customer_key) GROUP BY c.customer_key
UNION ALL
SELECT 'fact_credit_score' AS child_table, 'customer_key' AS child_column, CAST(c.customer_key AS BIGINT) AS key_value, count(*) AS orphan_rows FROM fact_credit_score c WHERE c.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer p WHERE p.customer_key = c.customer_key) GROUP BY c.customer_key
UNION ALL
SELECT 'fact_csr_interaction' AS child_table, 'customer_key' AS child_column, CAST(c.customer_key AS BIGINT) AS key_value, count(*) AS orphan_rows FROM fact_csr_interaction c WHERE c.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer p WHERE p.customer_key = c.customer_key) GROUP BY c.customer_key
UNION ALL
SELECT 'fact_transaction' AS child_table, 'customer_key' AS child_column, CAST(c.customer_key AS BIGINT) AS key_value, count(*) AS orphan_rows FROM fact_transaction c WHERE c.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer p WHERE p.customer_key = c.customer_key) GROUP BY c.customer_key
UNION ALL
SELECT 'fact_credit_card' AS child_table, 'product_key' AS child_column, CAST(c.product_key AS BIGINT) AS key_value, count(*) AS orphan_rows FROM fact_credit_card c WHERE c.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_key = c.product_key) GROUP BY c.product_key
UNION ALL
SELECT 'fact_csr_interaction' AS child_table, 'csr_key' AS child_column, CAST(c.csr_key AS BIGINT) AS key_value, count(*) AS orphan_rows FROM fact_csr_interaction c WHERE c.csr_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_csr p WHERE p.csr_key = c.csr_key) GROUP BY c.csr_key
UNION ALL
SELECT 'fact_transaction' AS child_table, 'account_key' AS child_column, CAST(c.account_key AS BIGINT) AS key_value, count(*) AS orphan_rows FROM fact_transaction c WHERE c.account_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_account p WHERE p.account_key = c.account_key) GROUP BY c.account_key
UNION ALL
SELECT 'fact_transaction' AS child_table, 'branch_key' AS child_column, CAST(c.branch_key AS BIGINT) AS key_value, count(*) AS orphan_rows FROM fact_transaction c WHERE c.branch_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_branch p WHERE p.branch_key = c.branch_key) GROUP BY c.branch_key
