WITH records AS (FROM stored_records)
SELECT * FROM {{statement_batches}}
