WITH causes AS (
    SELECT old_items_total <> new_items_total AS items_changed,
           old_checkouts_1m <> new_checkouts_1m AS month_changed,
           old_checkouts_6m <> new_checkouts_6m AS half_year_changed,
           old_branches <> new_branches AS branches_changed,
           old_availability <> new_availability AS availability_changed,
           count(*) AS n_titles
    FROM {{diff_snapshots}}
    WHERE change_type = 'updated'
    GROUP BY ALL
)
SELECT *, n_titles / sum(n_titles) OVER () AS share,
       NOT (items_changed OR branches_changed OR availability_changed) AS popularity_only
FROM causes
