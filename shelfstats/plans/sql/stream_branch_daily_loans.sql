SELECT homebranch AS branch, timezone('UTC', issuedate)::DATE AS loan_date,
       count(DISTINCT issue_id) AS n_loans, count(DISTINCT biblionumber) AS n_titles
FROM old_issues JOIN copies USING (itemnumber)
WHERE issuedate IS NOT NULL AND homebranch IS NOT NULL
GROUP BY ALL
