WITH loans AS (SELECT *, itemnumber NOT IN (SELECT itemnumber FROM copies) AS stray FROM {{loan_rows}}),
failures(table_name, check_name, n_failed) AS (
    SELECT 'biblioitems', 'no_copies', count(*) FROM biblioitems ANTI JOIN copies USING (biblionumber)
    UNION ALL SELECT 'biblioitems', 'repeated_key', count(*) - count(DISTINCT biblionumber) FROM biblioitems
    UNION ALL SELECT 'copies', 'unknown_title', count(*) FROM copies ANTI JOIN biblioitems USING (biblionumber)
    UNION ALL SELECT 'copies', 'null_flag', count(*)
        FROM copies WHERE itemlost IS NULL OR damaged IS NULL OR notforloan IS NULL
    UNION ALL SELECT 'copies', 'null_branch', count(*) FROM copies WHERE homebranch IS NULL OR holdingbranch IS NULL
    UNION ALL SELECT 'copies', 'comma_in_branch', count(*) FROM copies WHERE homebranch LIKE '%,%'
    UNION ALL SELECT 'reserves', 'unknown_copy', count(itemnumber) FROM reserves ANTI JOIN copies USING (itemnumber)
    UNION ALL SELECT 'branchtransfers', 'unknown_copy', count(itemnumber)
        FROM branchtransfers ANTI JOIN copies USING (itemnumber)
    UNION ALL SELECT 'branchtransfers', 'arrived_before_sent', count(*)
        FROM branchtransfers WHERE datearrived < datesent
    UNION ALL SELECT 'issues', 'unknown_copy', count(itemnumber) FROM loans WHERE is_current AND stray
    UNION ALL SELECT 'issues', 'null_copy', count(*) - count(itemnumber) FROM issues
    UNION ALL SELECT 'issues', 'null_date', count(*) - count(issuedate) FROM issues
    UNION ALL SELECT 'issues', 'repeated_key', count(*) - count(DISTINCT issue_id) FROM issues
    UNION ALL SELECT 'old_issues', 'unknown_copy', count(itemnumber) FROM loans WHERE NOT is_current AND stray
    UNION ALL SELECT 'old_issues', 'null_copy', count(*) - count(itemnumber) FROM old_issues
    UNION ALL SELECT 'old_issues', 'null_date', count(*) - count(issuedate) FROM old_issues
    UNION ALL SELECT 'old_issues', 'repeated_key', count(*) - count(DISTINCT issue_id) FROM old_issues
)
SELECT table_name, check_name, n_rows, n_failed FROM failures JOIN {{scan_sources}} USING (table_name)
