WITH placed AS (
    SELECT status,
           time_bucket(INTERVAL 15 MINUTE, timezone('UTC', requested_at))
               - to_minutes(unnest([0, 15, 30, 45])) AS begins
    FROM {{lookup_records}}
    JOIN (SELECT DISTINCT request_id, requested_at FROM lookup_requests) USING (request_id)
)
SELECT timezone('UTC', begins) AS period_start, timezone('UTC', begins + INTERVAL 1 HOUR) AS period_end,
       status, count(*) AS n_requests
FROM placed
GROUP BY ALL
