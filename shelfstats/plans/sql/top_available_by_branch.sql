SELECT branch,
       (row_number() OVER (PARTITION BY branch ORDER BY checkouts_1m DESC, checkouts_6m DESC, biblionumber))::INT
           AS place,
       biblionumber, checkouts_1m, checkouts_6m
FROM (SELECT *, unnest(availability) AS branch FROM {{title_summary}})
QUALIFY place <= 10
