-- The updates of a table named records, in batches of a thousand.
SELECT batch_no, count(*) AS n_titles, min(biblionumber) AS first_id, max(biblionumber) AS last_id,
       string_agg(statement, '' ORDER BY biblionumber) AS body
FROM (SELECT *, (row_number() OVER (ORDER BY biblionumber) + 999) // 1000 AS batch_no FROM {{upsert_statements}})
GROUP BY batch_no
