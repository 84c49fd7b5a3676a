SELECT biblionumber, items_total,
       coalesce(checkouts_1m, 0) AS checkouts_1m,
       coalesce(checkouts_6m, 0) AS checkouts_6m,
       coalesce(branches, []) AS branches,
       coalesce(availability, []) AS availability
FROM {{item_counts}}
LEFT JOIN {{checkouts_at_cycle}} USING (biblionumber)
LEFT JOIN {{home_branches}} USING (biblionumber)
LEFT JOIN {{available_branches}} USING (biblionumber)
