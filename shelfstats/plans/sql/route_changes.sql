WITH settings AS (
    SELECT *, n & 1 > 0 AS send_updates, n & 2 > 0 AS initial_import, n & 4 > 0 AS has_services, n & 8 > 0 AS has_graph
    FROM (SELECT *, unnest(range(16)) AS n FROM {{change_stats}})
)
SELECT send_updates, initial_import, has_services, has_graph,
       has_graph OR NOT initial_import AS accepted,
       CASE WHEN send_updates AND has_services AND NOT initial_import THEN n_new + n_updated ELSE 0 END AS n_notify,
       CASE WHEN has_graph THEN n_deleted ELSE 0 END AS n_delete,
       (initial_import AND has_graph)::BIGINT AS n_clear,
       CASE WHEN initial_import AND has_graph THEN (n_total + 999) // 1000 ELSE 0 END AS n_load
FROM settings
