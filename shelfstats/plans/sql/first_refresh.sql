WITH earlier AS {{title_summary}},
cycle AS (SELECT TIMESTAMPTZ '2017-03-31 12:15:00+00' AS as_of),
later AS {{summary_at_cycle}}
SELECT TIMESTAMPTZ '2017-03-31 12:00:00+00' AS cycle_time,
       count(*) AS n_new, 0 AS n_updated, 0 AS n_deleted, 0 AS n_unchanged, count(*) AS n_total
FROM earlier
UNION ALL
SELECT (SELECT as_of FROM cycle),
       count(*) FILTER (change_type = 'new'), count(*) FILTER (change_type = 'updated'),
       count(*) FILTER (change_type = 'deleted'), count(*) FILTER (change_type = 'unchanged'),
       count(*) FILTER (change_type <> 'deleted')
FROM {{record_differences}}
