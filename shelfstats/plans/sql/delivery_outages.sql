WITH attempts AS (
    SELECT *, count(*) FILTER (ok) OVER in_order AS successes, lead(sent_at) OVER in_order AS next_at
    FROM {{delivery_attempts}}
    WINDOW in_order AS (PARTITION BY request_kind ORDER BY sent_at, attempt_id)
)
SELECT request_kind,
       first(attempt_id ORDER BY sent_at, attempt_id) AS first_attempt_id,
       min(sent_at) AS started_at,
       max(sent_at) AS last_failed_at,
       last(next_at ORDER BY sent_at, attempt_id) AS recovered_at,
       count(*) AS n_attempts,
       count(DISTINCT biblionumber) AS n_titles
FROM attempts
WHERE NOT ok
GROUP BY request_kind, successes
HAVING count(*) >= 3
