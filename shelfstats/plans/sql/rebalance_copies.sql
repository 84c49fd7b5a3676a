WITH shelved AS (FROM {{copy_status}} WHERE available),
spare AS (
    SELECT itemnumber, biblionumber, homebranch AS from_branch,
           row_number() OVER (PARTITION BY biblionumber ORDER BY itemnumber) AS turn
    FROM (FROM shelved QUALIFY itemnumber > min(itemnumber) OVER (PARTITION BY biblionumber, homebranch))
),
demand AS (
    SELECT biblionumber, homebranch, count(DISTINCT issue_id) AS recent_loans
    FROM {{loan_rows}} JOIN copies USING (itemnumber)
    WHERE issuedate > TIMESTAMPTZ '2017-02-28 12:00:00+00' AND homebranch IS NOT NULL
    GROUP BY ALL
),
short AS (
    SELECT biblionumber, homebranch AS to_branch, recent_loans,
           row_number() OVER (PARTITION BY biblionumber ORDER BY recent_loans DESC, homebranch) AS turn
    FROM demand ANTI JOIN shelved USING (biblionumber, homebranch)
)
SELECT itemnumber, biblionumber, from_branch, to_branch, recent_loans FROM spare JOIN short USING (biblionumber, turn)
