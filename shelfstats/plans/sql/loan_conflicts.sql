SELECT issue_id,
       count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (NOT is_current) AS past_rows,
       count(DISTINCT row(itemnumber, issuedate)) AS n_variants,
       CASE WHEN n_variants > 1 THEN 'conflict'
            WHEN current_rows > 0 AND past_rows > 0 THEN 'in_both'
            ELSE 'repeated' END AS verdict
FROM {{loan_rows}}
GROUP BY issue_id
HAVING count(*) > 1
