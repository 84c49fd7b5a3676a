WITH titles AS (
    SELECT biblionumber, n_holds,
           coalesce(held_copies, 0) AS held_copies,
           coalesce(available_copies, 0) AS available_copies,
           coalesce(checkouts_1m, 0) AS checkouts_1m
    FROM (SELECT biblionumber, count(*) AS n_holds FROM reserves WHERE biblionumber IS NOT NULL GROUP BY ALL)
    LEFT JOIN {{title_holdings}} USING (biblionumber)
    LEFT JOIN {{available_branches}} USING (biblionumber)
    LEFT JOIN {{checkout_counts}} USING (biblionumber)
)
SELECT *, n_holds / nullif(held_copies, 0) AS holds_per_copy FROM titles WHERE n_holds > held_copies
