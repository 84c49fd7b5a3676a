SELECT issue_id, itemnumber, issuedate, true AS is_current, NULL AS returndate FROM issues
UNION ALL
SELECT issue_id, itemnumber, issuedate, false, returndate FROM old_issues
