WITH counted AS (
    SELECT 'biblioitems' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM biblioitems
    UNION ALL BY NAME
    SELECT 'copies' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM copies
    UNION ALL BY NAME
    SELECT 'reserves' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM reserves
    UNION ALL BY NAME
    SELECT 'branchtransfers' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM branchtransfers
    UNION ALL BY NAME
    SELECT 'issues' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM issues
    UNION ALL BY NAME
    SELECT 'old_issues' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM old_issues
)
SELECT table_name, column_name, n_rows, n_rows - figures[1] AS n_null, figures[2] AS n_distinct
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE figures)
JOIN {{scan_sources}} USING (table_name)
