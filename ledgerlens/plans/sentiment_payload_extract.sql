-- Label and score read from each interaction's sentiment payload.
SELECT csr_interaction_key,
       json_extract_string(try_cast(call_sentiment AS JSON), '$.label') AS payload_label,
       try_cast(json_extract(try_cast(call_sentiment AS JSON), '$.score') AS DOUBLE) AS payload_score,
       json_extract_string(try_cast(call_sentiment AS JSON), '$.label') = sentiment_label AS label_agrees
FROM fact_csr_interaction
