SELECT biblionumber, TIMESTAMPTZ '2017-03-31 12:00:00+00' AS updated, new_items_total AS items_total,
       new_checkouts_1m AS checkouts_1m, new_checkouts_6m AS checkouts_6m,
       new_branches AS branches, new_availability AS availability, change_type
FROM {{diff_snapshots}}
WHERE change_type <> 'unchanged'
