SELECT "recordId" AS record_id, 'notify' AS request_kind, 'services' AS target, 202 AS ok_status,
       "numItems" AS num_items, "homeBranches" AS home_branches, "availableBranches" AS available_branches
FROM {{change_notifications}}
UNION ALL
SELECT biblionumber::VARCHAR, 'delete', 'graph', 200, NULL, NULL, NULL FROM {{deleted_keys}}
