WITH status AS {{copy_status}},
stuck AS (
    SELECT itemnumber, count(*) AS open_transfers, min(datesent) AS oldest_sent
    FROM (SELECT DISTINCT * FROM {{open_transfers}})
    GROUP BY itemnumber
    HAVING bool_or(datesent IS NULL OR datesent < TIMESTAMPTZ '2017-03-17 12:00:00+00')
)
SELECT itemnumber, biblionumber, homebranch, open_transfers, oldest_sent,
       blockers = ['in_transit'] AND NOT EXISTS (
           FROM status AS other
           WHERE other.available AND other.biblionumber = own.biblionumber AND other.homebranch = own.homebranch
       ) AS hides_title
FROM status AS own JOIN stuck USING (itemnumber)
