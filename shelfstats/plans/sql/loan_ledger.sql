SELECT issue_id, biblionumber,
       max(issuedate) AS issuedate,
       coalesce(strftime(timezone('UTC', max(issuedate)), '%Y-%m'), 'unknown') AS issue_month,
       bool_or(is_current) AS is_current,
       count(*) AS n_rows
FROM {{loans_with_title}}
GROUP BY issue_id, biblionumber
