SELECT itemnumber, biblionumber, homebranch, last_issued,
       coalesce(checkouts_6m, 0) AS title_checkouts_6m, held_copies = 1 AS is_last_copy
FROM {{holding_items}}
JOIN {{title_holdings}} USING (biblionumber)
LEFT JOIN {{checkout_counts}} USING (biblionumber)
LEFT JOIN (SELECT itemnumber, max(issuedate) AS last_issued FROM {{loan_rows}} GROUP BY ALL) USING (itemnumber)
WHERE onloan IS NULL AND (last_issued IS NULL OR last_issued <= TIMESTAMPTZ '2016-09-30 12:00:00+00')
