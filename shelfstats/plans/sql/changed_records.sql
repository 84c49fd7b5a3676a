SELECT *
FROM {{refresh_cycle}}
WHERE biblionumber IN (SELECT biblionumber FROM {{diff_snapshots}} WHERE change_type IN ('new', 'updated'))
