SELECT biblionumber,
       count(DISTINCT issue_id) FILTER (
           timezone('UTC', issuedate) > timezone('UTC', as_of) - INTERVAL 1 MONTH
       ) AS checkouts_1m,
       count(DISTINCT issue_id) AS checkouts_6m
FROM {{loans_with_title}}
JOIN cycle ON timezone('UTC', issuedate) > timezone('UTC', as_of) - INTERVAL 6 MONTH
GROUP BY ALL
