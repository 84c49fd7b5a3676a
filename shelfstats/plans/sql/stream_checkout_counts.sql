SELECT *
FROM {{checkout_counts}}
JOIN (SELECT biblionumber, max(issuedate) AS last_issued FROM {{loans_with_title}} GROUP BY ALL) USING (biblionumber)
