SELECT 'biblioitems' AS table_name, count(*) AS n_rows FROM biblioitems
UNION ALL SELECT 'copies', count(*) FROM copies
UNION ALL SELECT 'reserves', count(*) FROM reserves
UNION ALL SELECT 'branchtransfers', count(*) FROM branchtransfers
UNION ALL SELECT 'issues', count(*) FROM issues
UNION ALL SELECT 'old_issues', count(*) FROM old_issues
