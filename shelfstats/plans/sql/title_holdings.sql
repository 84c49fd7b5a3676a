SELECT biblionumber, items_total, coalesce(held_copies, 0) AS held_copies, coalesce(branches, []) AS branches
FROM {{item_counts}}
LEFT JOIN (SELECT biblionumber, count(*) AS held_copies FROM {{holding_items}} GROUP BY ALL) USING (biblionumber)
LEFT JOIN {{home_branches}} USING (biblionumber)
