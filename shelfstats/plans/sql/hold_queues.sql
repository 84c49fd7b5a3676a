WITH queue AS (
    SELECT reserve_id, biblionumber, row_number() OVER (PARTITION BY biblionumber ORDER BY reserve_id) AS queue_place
    FROM reserves
    WHERE biblionumber IS NOT NULL AND itemnumber IS NULL
),
supply AS (
    SELECT biblionumber, itemnumber, homebranch AS branch, onloan AS due_on, available,
           row_number() OVER (PARTITION BY biblionumber ORDER BY available DESC, onloan, itemnumber) AS queue_place
    FROM {{copy_status}} JOIN (SELECT itemnumber, onloan FROM copies) USING (itemnumber)
    WHERE available OR blockers = ['on_loan']
),
spare AS (SELECT biblionumber, branch FROM supply ANTI JOIN queue USING (biblionumber, queue_place) WHERE available)
SELECT reserve_id, biblionumber, queue_place, itemnumber, branch, due_on,
       CASE WHEN available THEN 'ready' WHEN NOT available THEN 'awaiting_return' ELSE 'no_copy' END AS status,
       available IS TRUE AND NOT EXISTS (
           FROM spare WHERE spare.biblionumber = supply.biblionumber AND spare.branch = supply.branch
       ) AS empties_branch
FROM queue LEFT JOIN supply USING (biblionumber, queue_place)
