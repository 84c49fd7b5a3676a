WITH findings AS (
    SELECT itemnumber, biblionumber, onloan,
           count(DISTINCT issue_id) AS open_loans,
           CASE WHEN onloan IS NULL AND open_loans > 0 THEN 'unmarked'
                WHEN onloan IS NOT NULL AND open_loans = 0 THEN 'stale_mark'
                WHEN onloan IS NOT NULL AND open_loans > 1 THEN 'lent_twice' END AS finding
    FROM copies LEFT JOIN issues USING (itemnumber)
    GROUP BY itemnumber, biblionumber, onloan
)
SELECT findings.*, finding <> 'lent_twice' AND list_has_all(['on_loan'], blockers) AS affects_availability
FROM findings JOIN {{copy_status}} USING (itemnumber)
WHERE finding IS NOT NULL
