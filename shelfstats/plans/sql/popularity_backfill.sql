WITH month_ends AS (
    SELECT last_day(DATE '2016-04-01' + to_months(n::INT)) + INTERVAL 12 HOUR AS month_end FROM range(12) AS t(n)
),
loans AS (SELECT biblionumber, timezone('UTC', issuedate) AS issued FROM {{loan_ledger}})
SELECT biblionumber, timezone('UTC', month_end) AS as_of,
       count(*) FILTER (issued > month_end - INTERVAL 1 MONTH) AS checkouts_1m,
       count(*) AS checkouts_6m
FROM loans JOIN month_ends ON issued <= month_end AND issued > month_end - INTERVAL 6 MONTH
GROUP BY biblionumber, month_end
