WITH notifications AS (
    SELECT biblionumber, sent_at, http_status IS NOT DISTINCT FROM 202 AS accepted
    FROM delivery_log
    WHERE request_kind = 'notify'
),
loans AS (
    SELECT timezone('UTC', issuedate)::DATE AS loan_date,
           min(sent_at) FILTER (accepted) AS published_at,
           (epoch_us(published_at) - epoch_us(issuedate)) // 1000000 AS lag,
           min(sent_at) FILTER (NOT accepted) < coalesce(published_at, 'infinity') AS held_up
    FROM {{loan_ledger}} AS ledger
    LEFT JOIN notifications ON ledger.biblionumber = notifications.biblionumber AND sent_at >= issuedate
    WHERE issuedate BETWEEN (SELECT min(sent_at) FROM delivery_log) AND (SELECT max(sent_at) FROM delivery_log)
    GROUP BY issue_id, ledger.biblionumber, issuedate
)
SELECT loan_date, count(*) AS n_loans, count(lag) AS n_published,
       count(*) FILTER (lag <= 900) AS n_on_time, count(*) FILTER (held_up) AS n_held_up,
       quantile_disc(lag, 0.5) AS p50_seconds, quantile_disc(lag, 0.95) AS p95_seconds
FROM loans
GROUP BY loan_date
