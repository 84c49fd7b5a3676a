SELECT biblionumber::VARCHAR AS "recordId",
       coalesce(array_to_string(branches, ','), '') AS "homeBranches",
       coalesce(array_to_string(availability, ','), '') AS "availableBranches",
       items_total::VARCHAR AS "numItems"
FROM {{changed_records}}
