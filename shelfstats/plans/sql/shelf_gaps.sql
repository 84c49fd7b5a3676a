WITH states AS (
    SELECT -1 AS change_id, TIMESTAMPTZ '-infinity' AS changed_at, 'insert' AS change_kind, * FROM copies
    UNION
    SELECT * FROM copy_changes
),
stays AS (
    SELECT biblionumber, changed_at AS came,
           lead(changed_at) OVER (PARTITION BY itemnumber ORDER BY changed_at, change_id) AS went
    FROM states
    QUALIFY change_kind <> 'delete' AND onloan IS NULL AND deleted_on IS NULL
            AND itemlost = 0 AND notforloan = 0 AND homebranch = holdingbranch
),
steps AS (
    SELECT biblionumber, instant, sum(delta) AS delta
    FROM (SELECT biblionumber, unnest([came, went]) AS instant, unnest([1, -1]) AS delta FROM stays)
    WHERE instant IS NOT NULL
    GROUP BY biblionumber, instant
    HAVING sum(delta) <> 0
)
SELECT biblionumber, instant AS gap_start, lead(instant) OVER timeline AS gap_end
FROM steps
WINDOW timeline AS (PARTITION BY biblionumber ORDER BY instant)
QUALIFY sum(delta) OVER timeline = 0
