WITH fresh AS {{title_summary}},
earlier AS (
    SELECT biblionumber, 'branches' AS list_name, unnest(branches) AS branch FROM stored_records
    UNION SELECT biblionumber, 'availability', unnest(availability) FROM stored_records
),
later AS (
    SELECT biblionumber, 'branches' AS list_name, unnest(branches) AS branch FROM fresh
    UNION SELECT biblionumber, 'availability', unnest(availability) FROM fresh
)
SELECT *, 'gained' AS direction FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'lost' FROM (FROM earlier EXCEPT FROM later)
