-- Negative September 2025 calls from customers with a private banker, by banker and customer name.
SELECT pb.full_name AS private_banker_full_name, c.first_name || ' ' || c.last_name AS customer_full_name,
       f.call_description, CAST(f.call_datetime AS DATE) AS call_date, f.sentiment_label,
       min(f.interaction_date_key) AS min_interaction_date, max(f.interaction_date_key) AS max_interaction_date,
       count(DISTINCT f.call_id) AS distinct_call_count,
       count(DISTINCT pb.private_banker_key) AS distinct_private_banker_count,
       count(DISTINCT f.customer_key) AS distinct_customer_count,
       count(DISTINCT f.sentiment_label) AS distinct_sentiment_count
FROM fact_csr_interaction f
JOIN dim_customer c ON c.customer_key = f.customer_key
JOIN dim_private_banker pb ON pb.private_banker_key = c.private_banker_key
WHERE f.sentiment_label = 'negative' AND f.interaction_date_key BETWEEN 20250901 AND 20250930
GROUP BY pb.full_name, c.first_name, c.last_name, f.call_description, CAST(f.call_datetime AS DATE), f.sentiment_label
ORDER BY call_date DESC
