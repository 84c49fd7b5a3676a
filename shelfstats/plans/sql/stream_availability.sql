WITH changed_copies AS {{apply_copy_changes}}
SELECT biblionumber, items_total, branches, availability
FROM (WITH copies AS (FROM changed_copies) SELECT * FROM {{title_summary}})
