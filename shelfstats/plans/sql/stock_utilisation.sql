-- Each shelf's period is cut at every start and end, and the copies that are out are counted in each piece.
WITH period AS (
    SELECT TIMESTAMPTZ '2016-09-30 12:00:00+00' AS opening, TIMESTAMPTZ '2017-03-31 12:00:00+00' AS closing
),
held AS (SELECT itemnumber, biblionumber, homebranch AS branch FROM {{holding_items}}),
absences AS (
    SELECT itemnumber, issuedate AS began, max(returndate) AS ended
    FROM {{loan_rows}}
    GROUP BY issue_id, itemnumber, issuedate
    HAVING ended IS NOT NULL OR bool_or(is_current)
    UNION ALL
    SELECT itemnumber, datesent, datearrived FROM branchtransfers
),
spans AS (
    SELECT held.*, epoch_us(greatest(began, opening)) AS since, epoch_us(least(ended, closing)) AS until
    FROM absences JOIN held USING (itemnumber), period
    WHERE began IS NOT NULL AND since < until
),
pieces AS (
    SELECT *, lead(instant) OVER (PARTITION BY biblionumber, branch ORDER BY instant) - instant AS duration
    FROM (SELECT DISTINCT biblionumber, branch, unnest([since, until]) AS instant FROM spans)
),
levels AS (
    SELECT biblionumber, branch, instant, duration, count(DISTINCT itemnumber) AS n_out
    FROM pieces JOIN spans USING (biblionumber, branch)
    WHERE since <= instant AND instant < until
    GROUP BY ALL
)
SELECT biblionumber, branch, held_copies,
       coalesce(sum(duration * n_out), 0)::DOUBLE / whole / held_copies AS out_share,
       coalesce(sum(duration) FILTER (n_out = held_copies), 0)::DOUBLE / whole AS empty_share
FROM (SELECT biblionumber, branch, count(*) AS held_copies FROM held GROUP BY ALL)
LEFT JOIN levels USING (biblionumber, branch), (SELECT epoch_us(closing) - epoch_us(opening) AS whole FROM period)
GROUP BY biblionumber, branch, held_copies, whole
