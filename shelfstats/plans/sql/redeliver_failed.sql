WITH last_failures AS (
    SELECT *
    FROM {{delivery_attempts}}
    QUALIFY NOT bool_or(ok) OVER (PARTITION BY request_kind, biblionumber ORDER BY sent_at DESC, attempt_id DESC)
),
pending AS (
    SELECT biblionumber, request_kind, count(*) AS n_failures, min(sent_at) AS failing_since
    FROM last_failures
    GROUP BY ALL
),
payloads AS (
    SELECT biblionumber, items_total::VARCHAR AS num_items,
           coalesce(array_to_string(branches, ','), '') AS home_branches,
           coalesce(array_to_string(availability, ','), '') AS available_branches
    FROM stored_records
)
SELECT *
FROM pending LEFT JOIN payloads USING (biblionumber)
WHERE (request_kind = 'notify') = (num_items IS NOT NULL)
