SELECT biblionumber, checkouts_1m, checkouts_6m,
       rank() OVER (ORDER BY checkouts_6m DESC) AS popularity_rank,
       row_number() OVER by_place AS place,
       sum(checkouts_6m) OVER by_place / nullif(sum(checkouts_6m) OVER (), 0) AS running_share
FROM {{title_summary}}
WINDOW by_place AS (ORDER BY checkouts_6m DESC, checkouts_1m DESC, biblionumber)
