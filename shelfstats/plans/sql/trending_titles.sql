WITH lent AS (
    SELECT biblionumber, checkouts_1m,
           checkouts_6m - checkouts_1m AS earlier_checkouts,
           5 * (checkouts_1m + 1) / (earlier_checkouts + 5) AS lift
    FROM {{checkout_counts}}
    WHERE checkouts_1m > 0
)
SELECT (row_number() OVER (ORDER BY lift DESC, checkouts_1m DESC, biblionumber))::INT AS place, *
FROM lent
QUALIFY place <= 100
