SELECT 1::BIGINT AS commit_no, TIMESTAMPTZ '2017-03-24 12:00:00+00' AS cycle_time,
       count(*) AS n_new, 0 AS n_updated, 0 AS n_deleted, 0 AS n_unchanged, count(*) AS n_total
FROM stored_records
UNION ALL
SELECT 2, TIMESTAMPTZ '2017-03-31 12:00:00+00', * FROM {{change_stats}}
