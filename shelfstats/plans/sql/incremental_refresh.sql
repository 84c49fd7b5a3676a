WITH changed_copies AS {{apply_copy_changes}},
earlier AS {{title_summary}},
later AS (WITH copies AS (FROM changed_copies) SELECT * FROM {{title_summary}})
SELECT biblionumber, change_type, new_items_total AS items_total,
       new_checkouts_1m AS checkouts_1m, new_checkouts_6m AS checkouts_6m,
       new_branches AS branches, new_availability AS availability
FROM {{record_differences}}
WHERE change_type <> 'unchanged'
