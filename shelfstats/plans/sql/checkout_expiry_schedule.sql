-- Every cycle of the week around a loan's expiry is compared with the one before it. In the end all counts are 0.
WITH loans AS (SELECT biblionumber, timezone('UTC', issuedate) AS issued FROM {{loan_ledger}}),
nearby AS (
    SELECT *, unnest(range(issued::DATE + to_months(months) - INTERVAL 1 DAY,
                           issued::DATE + to_months(months) + INTERVAL 6 DAY, INTERVAL 15 MINUTE)) AS cycle
    FROM loans, (VALUES (1), (6)) AS windows(months)
    WHERE issued + to_months(months) > TIMESTAMP '2017-03-20'
),
steps AS (
    SELECT biblionumber, cycle, months,
           (issued > cycle - to_months(months))::INT
           - (issued > (cycle - INTERVAL 15 MINUTE) - to_months(months))::INT AS step
    FROM nearby
    WHERE cycle > TIMESTAMP '2017-03-31 12:00:00' AND step <> 0
),
changes AS (
    SELECT biblionumber, cycle, sum(if(months = 1, step, 0)) AS step_1m, sum(if(months = 6, step, 0)) AS step_6m
    FROM steps
    GROUP BY ALL
    HAVING step_1m <> 0 OR step_6m <> 0
)
SELECT biblionumber, timezone('UTC', cycle) AS cycle_time,
       (step_1m - sum(step_1m) OVER from_here_on)::BIGINT AS checkouts_1m,
       (step_6m - sum(step_6m) OVER from_here_on)::BIGINT AS checkouts_6m
FROM changes
WINDOW from_here_on AS (PARTITION BY biblionumber ORDER BY cycle DESC)
