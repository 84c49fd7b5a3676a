-- Compares two tables of record values, named earlier and later.
SELECT biblionumber,
       CASE WHEN o.items_total IS NULL THEN 'new'
            WHEN n.items_total IS NULL THEN 'deleted'
            WHEN o.items_total = n.items_total
                 AND o.checkouts_1m = n.checkouts_1m AND o.checkouts_6m = n.checkouts_6m
                 AND o.branches = n.branches AND o.availability = n.availability THEN 'unchanged'
            ELSE 'updated' END AS change_type,
       o.items_total AS old_items_total, o.checkouts_1m AS old_checkouts_1m, o.checkouts_6m AS old_checkouts_6m,
       o.branches AS old_branches, o.availability AS old_availability,
       n.items_total AS new_items_total, n.checkouts_1m AS new_checkouts_1m, n.checkouts_6m AS new_checkouts_6m,
       n.branches AS new_branches, n.availability AS new_availability
FROM earlier AS o FULL JOIN later AS n USING (biblionumber)
