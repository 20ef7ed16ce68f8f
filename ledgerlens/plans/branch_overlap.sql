-- Branches of one city with the customers they share.
WITH visits AS (
    SELECT DISTINCT b.branch_key, b.geography_key, f.customer_key
    FROM fact_transaction f JOIN dim_branch b USING (branch_key) WHERE b.geography_key IS NOT NULL
),
sizes AS (SELECT branch_key, count(*) AS n FROM visits GROUP BY branch_key),
shared AS (
    SELECT a.branch_key, b.branch_key AS other_branch_key, count(*) AS shared_customers
    FROM visits a JOIN visits b ON a.geography_key = b.geography_key AND a.customer_key = b.customer_key AND a.branch_key < b.branch_key
    GROUP BY ALL
)
SELECT s.branch_key, s.other_branch_key, x.n AS customers, y.n AS other_customers, shared_customers,
       shared_customers / least(x.n, y.n)::DOUBLE AS overlap
FROM shared s JOIN sizes x ON x.branch_key = s.branch_key JOIN sizes y ON y.branch_key = s.other_branch_key
