WITH first_commit AS {{write_snapshot}},
second_commit AS (
    WITH cycle AS (SELECT TIMESTAMPTZ '2017-03-27 12:00:00+00' AS as_of)
    SELECT * EXCLUDE (change_type) FROM {{records_at_cycle}}
),
third_commit AS (
    WITH cycle AS (SELECT TIMESTAMPTZ '2017-03-30 12:00:00+00' AS as_of), stored_records AS (FROM second_commit)
    SELECT * EXCLUDE (change_type) FROM {{records_at_cycle}}
),
documents AS (
    SELECT 0 AS commit_no, * FROM (WITH stored_records AS (FROM first_commit) FROM {{export_records_json}})
    UNION ALL SELECT 1, * FROM (WITH stored_records AS (FROM second_commit) FROM {{export_records_json}})
    UNION ALL SELECT 2, * FROM (WITH stored_records AS (FROM third_commit) FROM {{export_records_json}})
),
requests AS (
    SELECT DISTINCT request_id,
           (requested_at >= TIMESTAMPTZ '2017-03-27 12:00:00+00')::INT
           + (requested_at >= TIMESTAMPTZ '2017-03-30 12:00:00+00')::INT AS commit_no
    FROM lookup_requests
)
SELECT request_id, TIMESTAMPTZ '2017-03-24 12:00:00+00' + to_hours(72 * commit_no) AS cycle_time, biblionumber,
       CASE WHEN status = 'invalid' THEN 400 WHEN json_text IS NULL THEN 404 ELSE 200 END AS http_status,
       coalesce(json_text, if(status = 'invalid', 'record ID must be an integer', 'not found') || chr(10)) AS body
FROM requests JOIN {{lookup_records}} USING (request_id) LEFT JOIN documents USING (commit_no, biblionumber)
