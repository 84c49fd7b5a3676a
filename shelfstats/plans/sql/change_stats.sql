SELECT count(*) FILTER (change_type = 'new') AS n_new,
       count(*) FILTER (change_type = 'updated') AS n_updated,
       count(*) FILTER (change_type = 'deleted') AS n_deleted,
       count(*) FILTER (change_type = 'unchanged') AS n_unchanged,
       count(*) FILTER (change_type <> 'deleted') AS n_total
FROM {{diff_snapshots}}
