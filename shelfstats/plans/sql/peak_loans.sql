WITH spans AS (
    SELECT biblionumber, issuedate, max(returndate) AS ended
    FROM {{loans_with_title}}
    WHERE issuedate IS NOT NULL
    GROUP BY biblionumber, issue_id, itemnumber, issuedate
    HAVING ended > issuedate OR (ended IS NULL AND bool_or(is_current))
),
moves AS (
    SELECT biblionumber, issuedate AS instant, 1 AS delta FROM spans
    UNION ALL
    SELECT biblionumber, ended, -1 FROM spans WHERE ended IS NOT NULL
),
levels AS (SELECT *, sum(delta) OVER (PARTITION BY biblionumber ORDER BY instant) AS lent FROM moves)
SELECT biblionumber, items_total,
       count(*) FILTER (delta = 1) AS n_loans,
       max(lent)::BIGINT AS peak,
       first(instant ORDER BY lent DESC, instant) AS peak_at
FROM levels JOIN {{item_counts}} USING (biblionumber)
GROUP BY ALL
