-- Branches in the bottom quarter of their region by transaction value.
WITH t AS (SELECT branch_key, count(*) AS n, sum(transaction_amount) AS s FROM fact_transaction GROUP BY branch_key),
r AS (
    SELECT b.branch_id, g.region_name, coalesce(t.n, 0) AS transaction_count,
           CAST(coalesce(t.s, 0) AS DECIMAL(38,2)) AS total_amount
    FROM dim_branch b LEFT JOIN dim_geography g ON g.geography_key = b.geography_key
    LEFT JOIN t ON t.branch_key = b.branch_key
), p AS (SELECT *, percent_rank() OVER (PARTITION BY region_name ORDER BY total_amount) AS pct_rank FROM r)
SELECT * FROM p WHERE pct_rank <= 0.25
