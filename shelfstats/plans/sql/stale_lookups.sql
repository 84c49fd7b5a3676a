SELECT timezone('UTC', requested_at)::DATE AS request_date,
       count(*) AS n_requests,
       count(*) FILTER (change_type = 'new') AS n_missed,
       count(*) FILTER (change_type = 'deleted') AS n_gone,
       count(*) FILTER (change_type = 'updated') AS n_outdated,
       count(*) FILTER (NOT list_has_all(coalesce(new_availability, []), old_availability)) AS n_false_available
FROM {{lookup_records}}
JOIN (SELECT DISTINCT request_id, requested_at FROM lookup_requests) USING (request_id)
LEFT JOIN {{diff_snapshots}} USING (biblionumber)
WHERE status IN ('found', 'not_found')
GROUP BY ALL
