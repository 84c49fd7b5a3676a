SELECT * REPLACE (coalesce(branches, []) AS branches, coalesce(availability, []) AS availability)
FROM stored_records
