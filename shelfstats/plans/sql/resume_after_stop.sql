WITH cycle AS (SELECT TIMESTAMPTZ '2017-03-31 12:15:00+00' AS as_of)
SELECT * FROM {{records_at_cycle}}
