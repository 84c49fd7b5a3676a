-- Each title that a cycle's changes can touch is summarised from scratch, at that cycle and one pause before.
WITH changes AS (
    SELECT *, epoch_us(changed_at) AS micros,
           ((epoch_us(TIMESTAMPTZ '2017-03-31 12:00:00+00') - micros) % pause + pause) % pause AS wait,
           micros + wait AS cycle
    FROM (SELECT DISTINCT * FROM copy_changes),
         (SELECT unnest([5, 15, 60, 1440]) AS pause_minutes, pause_minutes * 60000000::BIGINT AS pause)
),
versions AS (
    SELECT *, coalesce(epoch_us(changed_at), -(1::BIGINT << 62)) AS since,
           lead(epoch_us(changed_at), 1, 1::BIGINT << 62) OVER (
               PARTITION BY itemnumber ORDER BY changed_at NULLS FIRST, change_id
           ) AS until
    FROM (FROM copies UNION ALL BY NAME SELECT DISTINCT * FROM copy_changes)
    QUALIFY change_kind IS DISTINCT FROM 'delete'
),
judged AS (
    SELECT biblionumber, homebranch, since, until,
           itemlost = 0 AND damaged = 0 AND notforloan <> 1 AND deleted_on IS NULL AND homebranch IS NOT NULL AS held,
           onloan IS NULL AND homebranch = holdingbranch AND notforloan = 0 AND itemlost = 0 AND deleted_on IS NULL
           AND biblionumber IN {{live_titles}}
           AND itemnumber NOT IN (SELECT itemnumber FROM reserves WHERE itemnumber IS NOT NULL)
           AND itemnumber NOT IN (SELECT itemnumber FROM {{open_transfers}}) AS available
    FROM versions
),
touched AS (
    SELECT DISTINCT pause_minutes, cycle, versions.biblionumber, unnest([cycle - pause, cycle]) AS instant
    FROM changes JOIN versions ON changes.itemnumber = versions.itemnumber AND since <= cycle AND until > cycle - pause
),
states AS (
    SELECT pause_minutes, cycle, touched.biblionumber, instant, count(*) AS items_total,
           list_sort(list(DISTINCT homebranch) FILTER (held)) AS branches,
           list_sort(list(DISTINCT homebranch) FILTER (available)) AS availability
    FROM touched JOIN judged ON touched.biblionumber = judged.biblionumber AND since <= instant AND until > instant
    GROUP BY ALL
),
titles AS (
    SELECT pause_minutes, cycle, biblionumber, min(instant) = cycle AS is_new, max(instant) < cycle AS is_gone,
           count(DISTINCT (items_total, branches, availability)) = 2 AS differs
    FROM states
    GROUP BY pause_minutes, cycle, biblionumber
)
SELECT pause_minutes, timezone('UTC', make_timestamp(cycle)) AS cycle_time, n_changes, mean_wait_seconds,
       count(*) FILTER (is_new) AS n_new, count(*) FILTER (differs) AS n_updated, count(*) FILTER (is_gone) AS n_deleted
FROM (
    SELECT pause_minutes, cycle, count(*) AS n_changes, sum(wait)::DOUBLE / count(*) / 1e6 AS mean_wait_seconds
    FROM changes
    GROUP BY ALL
) LEFT JOIN titles USING (pause_minutes, cycle)
GROUP BY ALL
