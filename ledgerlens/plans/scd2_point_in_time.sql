-- Each interaction with the representative version valid on the call date.
WITH c AS (
    SELECT f.csr_interaction_key, CAST(f.call_datetime AS DATE) AS call_date, d.csr_id
    FROM fact_csr_interaction f LEFT JOIN dim_csr d ON d.csr_key = f.csr_key
), v AS (
    SELECT c.csr_interaction_key, v.csr_key, v.department,
           row_number() OVER (PARTITION BY c.csr_interaction_key ORDER BY v.effective_date DESC, v.csr_key DESC) AS rn
    FROM c JOIN dim_csr v ON v.csr_id = c.csr_id AND v.effective_date <= c.call_date AND v.expiry_date > c.call_date
)
SELECT c.csr_interaction_key, c.call_date, c.csr_id, v.csr_key AS valid_csr_key, v.department
FROM c LEFT JOIN v ON v.csr_interaction_key = c.csr_interaction_key AND v.rn = 1
