-- One e-mail row per private banker listing their clients' negative September 2025 calls.
WITH c AS (
    SELECT pb.private_banker_key, pb.email, pb.full_name AS banker, f.call_id,
           min((CAST(f.call_datetime AS DATE), coalesce(cu.first_name, '') || ' ' || coalesce(cu.last_name, ''), f.call_description)) AS r
    FROM fact_csr_interaction f
    JOIN dim_customer cu ON cu.customer_key = f.customer_key
    JOIN dim_private_banker pb ON pb.private_banker_key = cu.private_banker_key
    WHERE f.sentiment_label = 'negative' AND f.interaction_date_key BETWEEN 20250901 AND 20250930
    GROUP BY ALL
), e AS (
    SELECT *, r[1] AS d, row_number() OVER (PARTITION BY private_banker_key ORDER BY r[1] DESC, call_id) AS rk FROM c
), h AS (
    SELECT private_banker_key, email, banker, rk,
           '<tr><td>' || strftime(d, '%Y-%m-%d') || '</td><td>'
           || replace(replace(replace(replace(replace(coalesce(r[2], ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')
           || '</td><td>'
           || replace(replace(replace(replace(replace(coalesce(r[3], ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')
           || '</td></tr>' AS html
    FROM e WHERE rk <= 50
)
SELECT private_banker_key, any_value(email) AS recipient_email, 'Negative calls 2025-09: ' || any_value(banker) AS subject,
       '<table><tr><th>date</th><th>customer</th><th>issue</th></tr>' || string_agg(html, '' ORDER BY rk) || '</table>' AS body
FROM h GROUP BY private_banker_key
