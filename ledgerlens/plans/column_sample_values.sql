-- The three most frequent values of each customer text column.
WITH l AS (
    UNPIVOT (SELECT customer_id, first_name, last_name, gender, address, city, contact_number, email FROM dim_customer)
    ON customer_id, first_name, last_name, gender, address, city, contact_number, email
    INTO NAME column_name VALUE sample_value
), c AS (
    SELECT column_name, sample_value, count(*) AS occurrences FROM l WHERE sample_value IS NOT NULL GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, sample_value COLLATE "binary") AS value_rank FROM c
)
SELECT column_name, CAST(value_rank AS INT) AS value_rank, sample_value, occurrences FROM r WHERE value_rank <= 3
